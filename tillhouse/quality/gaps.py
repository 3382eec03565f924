"""Detect gaps in the operational table that are candidates for a backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, datediff, expr, lag

from tillhouse.functions.ids import id_day, id_line_number
from tillhouse.operators.columns import with_columns_evaluated_once
from tillhouse.operators.dimensions import sorted_dense_keys
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import PARTITION_ID_COLUMN, sort_with_partition_ids
from tillhouse.runtime import checkpoint_rows


def find_missing_store_days(sales: DataFrame) -> DataFrame:
    """Return the date ranges with no sales between each store's first and last sales date.

    `chain_open_days` counts the days in a gap on which another store had sales; 0 means a chain-wide closure.
    """
    date_col = "transaction_date"
    store_days = checkpoint_rows(sales.select("store_id", date_col).dropna().distinct())
    numbered_days = lookup(
        store_days,
        sorted_dense_keys(store_days, [date_col], "open_day_no"),
        [date_col],
        small=True,
    )
    store_window = Window.partitionBy("store_id").orderBy(date_col)
    previous_date = lag(date_col).over(store_window)
    gaps = numbered_days.select(
        "store_id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub(date_col, 1).alias("gap_end"),
        (datediff(date_col, previous_date) - 1).alias("gap_days"),
        (col("open_day_no") - lag("open_day_no").over(store_window) - 1)
        .cast("int")
        .alias("chain_open_days"),
    )
    return gaps.filter("gap_days > 0")


def _find_gaps(ranges: DataFrame, window: WindowSpec) -> DataFrame:
    """Return the gaps between consecutive [`low`, `high`] ranges in each window partition."""
    gaps = ranges.select(
        "sale_date",
        (lag("high").over(window.orderBy("low")) + 1).alias("first_missing"),
        (col("low") - 1).alias("last_missing"),
    )
    return gaps.withColumn(
        "missing_count", expr("last_missing - first_missing + 1")
    ).filter("missing_count > 0")


def find_missing_line_numbers(sales: DataFrame) -> DataFrame:
    """Return the ranges of missing line numbers per day, parsing the date and number from each transaction id.

    A day may be too large for one task, so gaps are detected within each range partition and then between partitions.
    """
    transaction_id = col("transaction_id")
    id_parts = {
        "sale_date": id_day(transaction_id),
        "number": id_line_number(transaction_id),
    }
    numbers = sort_with_partition_ids(
        with_columns_evaluated_once(sales, id_parts).select(*id_parts).dropna(),
        list(id_parts),
    )
    unit_ranges = numbers.withColumns({"low": col("number"), "high": col("number")})
    partition_bounds = numbers.groupBy("sale_date", PARTITION_ID_COLUMN).agg(
        F.min("number").alias("low"), F.max("number").alias("high")
    )
    gaps_within_partitions = _find_gaps(
        unit_ranges, Window.partitionBy("sale_date", PARTITION_ID_COLUMN)
    )
    return gaps_within_partitions.unionByName(
        _find_gaps(partition_bounds, Window.partitionBy("sale_date"))
    )
