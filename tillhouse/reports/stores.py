"""Daily store reports. Window functions run over daily totals, never over individual sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, lead, weekday, when

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import line_value, safe_divide, sales_aggregates
from tillhouse.operators.cursors import date_spine


def aggregate_daily_store_sales(sales_df: DataFrame) -> DataFrame:
    """Aggregate lines, units and revenue per `store_id` and `sale_date`, excluding rows where either is null."""
    valid_df = sales_df.filter(
        col("store_id").isNotNull() & col("transaction_date").isNotNull()
    )
    return valid_df.groupBy("store_id", col("transaction_date").alias("sale_date")).agg(
        *sales_aggregates(line_value())
    )


def compute_daily_trend(sales_df: DataFrame) -> DataFrame:
    """Return daily sales per store with gaps zero-filled, a seven-day moving average and month-to-date revenue."""
    store_window = Window.partitionBy("store_id")
    daily_df = aggregate_daily_store_sales(sales_df).withColumnRenamed(
        "sale_date", "traded_on"
    )
    span_end = date_sub(lead("traded_on").over(store_window.orderBy("traded_on")), 1)
    spans_df = daily_df.withColumns(
        {"first_date": col("traded_on"), "last_date": coalesce(span_end, "traded_on")}
    )
    is_gap_day = col("sale_date") != col("traded_on")
    metric_cols = [
        when(is_gap_day, 0).otherwise(col(name)).alias(name)
        for name in ("line_count", "revenue")
    ]
    filled_df = date_spine(spans_df, "sale_date").select(
        "store_id", "sale_date", *metric_cols
    )
    rolling_window = store_window.orderBy("sale_date").rowsBetween(-6, 0)
    month_window = Window.partitionBy(
        "store_id", month_start(col("sale_date"))
    ).orderBy("sale_date")
    return filled_df.withColumns(
        {
            "avg_revenue_7d": safe_divide(
                F.sum("revenue").over(rolling_window), count("*").over(rolling_window)
            ),
            "month_to_date": F.sum("revenue").over(month_window),
        }
    )


def detect_daily_anomalies(
    sales_df: DataFrame, min_peer_days: int = 8, max_deviations: int = 5
) -> DataFrame:
    """Find daily revenue outliers per store and weekday, which may indicate a missed or duplicate load.

    Distance from the median is measured in median absolute deviations (MAD), which are robust to outliers.
    Calculations use cents, where halves are exact, so a day exactly on the threshold is never flagged.
    """
    daily_df = aggregate_daily_store_sales(
        sales_df.dropna(subset=["transaction_qty", "unit_price"])
    )
    window = Window.partitionBy("store_id", "weekday")
    cents = col("cents")
    median = col("median")
    deviation = col("deviation")
    stats_df = (
        daily_df.withColumns(
            {
                "cents": (col("revenue") * 100).cast("double"),
                "weekday": weekday("sale_date"),
            }
        )
        .withColumns(
            {
                "peer_days": count("*").over(window).cast("int"),
                "median": F.median(cents).over(window),
            }
        )
        .withColumn("deviation", F.median(F.abs(cents - median)).over(window))
    )
    is_outlier = (deviation > 0) & (F.abs(cents - median) > max_deviations * deviation)
    return stats_df.filter((col("peer_days") >= min_peer_days) & is_outlier).select(
        "store_id",
        "sale_date",
        "revenue",
        "peer_days",
        (median / 100).alias("median_revenue"),
        (deviation / 100).alias("median_deviation"),
        safe_divide(cents - median, deviation).alias("score"),
    )
