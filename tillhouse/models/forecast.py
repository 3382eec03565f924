"""Forecast daily demand per store as a recency-weighted level times weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    weekday,
    when,
)

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.cursors import date_spine
from tillhouse.operators.joins import lookup
from tillhouse.periods import DateRange, date_literal
from tillhouse.reports.stores import aggregate_daily_store_sales
from tillhouse.runtime import checkpoint_rows


def forecast_demand(
    sales_df: DataFrame,
    horizon: DateRange,
    half_life_days: float = 28.0,
    prior_units: float = 50.0,
) -> DataFrame:
    """Forecast units per store for each trading day in `horizon`, training only on earlier sales.

    Each store is assumed to keep its share of the chain's average sales for each weekday. `actual_units`
    and `baseline_units` (the store's unweighted daily mean) are included for comparison.

    Args:
        half_life_days: Half-life of the exponential decay that weights each day in a store's share.
        prior_units: Smoothing strength: the units a store must have sold on a weekday for its own
            seasonality to have the same weight as the chain's.
    """
    sale_date = col("sale_date")
    units = col("units")
    chain_avg = col("chain_usual")
    is_training = sale_date < date_literal(horizon.start)
    valid_df = sales_df.dropna(subset=["transaction_qty"])
    store_daily_df = checkpoint_rows(
        aggregate_daily_store_sales(valid_df)
        .filter(sale_date <= date_literal(horizon.end))
        .select("store_id", sale_date, units)
    )

    chain_daily_df = store_daily_df.groupBy(sale_date).agg(
        when(is_training, greatest(F.sum(units), lit(0))).alias("past_units")
    )
    trading_days_df = chain_daily_df.withColumn("weekday", weekday(sale_date)).select(
        sale_date,
        "weekday",
        avg("past_units").over(Window.partitionBy("weekday")).alias("chain_usual"),
    )
    training_day_count = (
        store_daily_df.filter(is_training).select(sale_date).distinct().count()
    )
    stores_df = (
        store_daily_df.filter(is_training)
        .groupBy("store_id")
        .agg(F.min(sale_date).alias("first_date"))
    )
    spine_df = date_spine(
        stores_df.withColumn("last_date", date_literal(horizon.end)), "sale_date"
    )
    grid_df = (
        lookup(spine_df, trading_days_df, ["sale_date"], "inner", small=True)
        .join(store_daily_df, ["store_id", "sale_date"], "left")
        .fillna(0, ["units"])
    )

    store_window = Window.partitionBy("store_id")
    store_weekday_window = Window.partitionBy("store_id", "weekday")
    training_mask = is_training.cast("int")
    recency_weight = when(
        is_training,
        F.pow(0.5, datediff(date_literal(horizon.start), sale_date) / half_life_days),
    )
    fitted_df = grid_df.withColumns(
        {
            "training_units": F.sum(training_mask * units).over(store_window),
            "overall_share": safe_divide(
                F.sum(training_mask * units).over(store_window),
                F.sum(training_mask * chain_avg).over(store_window),
            ),
            "recent_share": safe_divide(
                F.sum(recency_weight * units).over(store_window),
                F.sum(recency_weight * chain_avg).over(store_window),
            ),
        }
    )
    seasonal_factor = safe_divide(
        greatest(F.sum(training_mask * units).over(store_weekday_window), lit(0))
        + prior_units,
        greatest(
            F.sum(training_mask * chain_avg).over(store_weekday_window)
            * col("overall_share"),
            lit(0),
        )
        + prior_units,
    )
    baseline = safe_divide(col("training_units"), lit(training_day_count))
    forecast = coalesce(col("recent_share") * chain_avg * seasonal_factor, baseline)
    return fitted_df.select(
        "store_id",
        sale_date,
        units.alias("actual_units"),
        baseline.alias("baseline_units"),
        greatest(forecast, lit(0.0)).alias("forecast_units"),
    ).filter(~is_training)
