"""Estimate the price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, log, trunc, when

from tillhouse.functions.numbers import safe_divide, sales_aggregates
from tillhouse.operators.joins import lookup
from tillhouse.operators.star import DATES, PRODUCTS, StarSchema
from tillhouse.runtime import checkpoint_rows

# Below this sum of squared log-price deviations, prices are treated as constant and elasticity is null.
_MIN_PRICE_VARIATION = 1e-6


def price_elasticity(star: StarSchema) -> DataFrame:
    """Estimate elasticity per category by regressing each product's weekly log market share on log price.

    Both are demeaned per product (product fixed effects), so cheap products outselling expensive ones
    is not mistaken for a price response. Using shares controls for chain-wide changes in demand.
    """
    sales_df = star.fact_sales.filter("transaction_qty > 0 AND total_amount > 0")
    with_week_df = star.attach(
        sales_df, DATES, trunc("transaction_date", "week").alias("week"), how="inner"
    )
    observations_df = checkpoint_rows(
        star.attach(with_week_df, PRODUCTS, "product_category")
        .dropna(subset=["product_category"])
        .groupBy("product_category", "product_id", "week")
        .agg(*sales_aggregates("total_amount"))
    )
    weekly_totals_df = observations_df.groupBy("week").agg(
        F.sum("units").alias("week_units")
    )
    log_values_df = lookup(
        observations_df, weekly_totals_df, ["week"], small=True
    ).withColumns(
        {
            "x": log(safe_divide(col("revenue"), col("units"))),
            "y": log(safe_divide(col("units"), col("week_units"))),
        }
    )
    product_window = Window.partitionBy("product_id")
    demeaned_df = log_values_df.withColumns(
        {name: col(name) - avg(name).over(product_window) for name in ("x", "y")}
    )
    sum_xy = F.sum(col("x") * col("y"))
    sum_xx = F.sum(col("x") * col("x"))
    return demeaned_df.groupBy("product_category").agg(
        count_distinct("product_id").alias("products"),
        count("*").alias("observations"),
        when(sum_xx >= _MIN_PRICE_VARIATION, safe_divide(sum_xy, sum_xx)).alias(
            "elasticity"
        ),
    )
