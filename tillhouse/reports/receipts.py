"""Receipt reports. A receipt is the set of sales lines with the same store, date and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import line_value, safe_divide
from tillhouse.functions.times import wrap_duration
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.ordering import exact_median
from tillhouse.runtime import checkpoint_rows
from tillhouse.schemas import DATE, LONG, TEXT, build_schema
from tillhouse.sources.tables import TableLayout
from tillhouse.sources.targets import sale_day

RECEIPT_KEY = ("store_id", "transaction_date", "transaction_time")

RECEIPT_SKETCHES = TableLayout(
    build_schema(
        transaction_date=DATE,
        product_category=TEXT,
        line_count=LONG,
        sketch=BinaryType(),
    ),
    key=("transaction_date", "product_category"),
    partition=sale_day,
    by_calendar=True,
    key_partition=sale_day,
)

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def get_receipt_lines(sales_df: DataFrame) -> DataFrame:
    """Return the operational rows with a complete receipt key, wrapping their time to a 24-hour day."""
    valid_df = sales_df.dropna(subset=list(RECEIPT_KEY))
    return valid_df.withColumn(
        "transaction_time", wrap_duration(col("transaction_time"))
    )


def aggregate_monthly_receipts(sales_df: DataFrame) -> DataFrame:
    """Compute the receipt count, mean line count, and mean and median value per store and month."""
    group_cols = ["store_id", "month_start"]
    value = col("value")
    receipt_count = col("receipts")
    value_counts_df = checkpoint_rows(
        get_receipt_lines(sales_df)
        .dropna(subset=["transaction_qty", "unit_price"])
        .groupBy(*RECEIPT_KEY)
        .agg(count("*").alias("lines"), F.sum(line_value()).alias("value"))
        .groupBy(
            "store_id", month_start(col("transaction_date")).alias("month_start"), value
        )
        .agg(
            count("*").alias("receipts"),
            count_if(col("lines") > 1).alias("multi_line_receipts"),
            F.sum("lines").alias("lines"),
        )
    )
    metrics_df = value_counts_df.groupBy(*group_cols).agg(
        F.sum(receipt_count).alias("receipts"),
        F.sum("multi_line_receipts").alias("multi_line_receipts"),
        safe_divide(F.sum("lines"), F.sum(receipt_count)).alias("avg_lines"),
        safe_divide(F.sum(value * receipt_count), F.sum(receipt_count)).alias(
            "avg_value"
        ),
    )
    return metrics_df.join(
        exact_median(value_counts_df, group_cols, "value", "receipts", "median_value"),
        group_cols,
    )


def sketch_receipts(sales_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of receipts per date and category, to be stored as `RECEIPT_SKETCHES`.

    Receipt counts are not additive across categories, but sketches can be merged.
    """
    sketch = hll_sketch_agg(xxhash64(*RECEIPT_KEY), _HLL_LG_CONFIG_K)
    lines_df = get_receipt_lines(sales_df).dropna(subset=["product_category"])
    return lines_df.groupBy(*RECEIPT_SKETCHES.key).agg(
        count("*").alias("line_count"), sketch.alias("sketch")
    )


def estimate_receipts(sketches_df: DataFrame) -> DataFrame:
    """Return line counts and approximate receipt counts per month and category; a null in either marks a total."""
    group_cols = ("month_start", "product_category")
    agg_exprs = (
        F.sum("line_count").alias("line_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    with_month_df = sketches_df.withColumn(
        "month_start", month_start(col("transaction_date"))
    )
    zero_total_df = sketches_df.sparkSession.range(1).select(lit(0).alias("line_count"))
    cube_df = union_by_name(
        with_month_df.cube(*group_cols).agg(*agg_exprs), zero_total_df
    )
    return cube_df.groupBy(*group_cols).agg(
        F.sum("line_count").alias("line_count"),
        coalesce(F.max(hll_sketch_estimate("sketch")), lit(0)).alias("approx_receipts"),
    )
