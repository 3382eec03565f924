"""Standalone filter, projection, join and sort queries, each applied to a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tillhouse.operators import columns, filters, merging, ordering
from tillhouse.operators.cleaning import get_keyed_sales
from tillhouse.operators.snapshot import build_product_dimension
from tillhouse.operators.star import normalize_date_time
from tillhouse.periods import DateRange
from tillhouse.queries.datasets import read_rules, read_table
from tillhouse.schemas import CLEAN_SALES, SALE_ORDER, SNAPSHOT_STAR

_Q4_2024 = DateRange.parse("2024-10-01", "2024-12-31")
_Q1_2025 = DateRange.parse("2025-01-01", "2025-03-31")


def _read_keyed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_keyed_sales(
        read_table(spark, data_dir, "pos_export"), rules=read_rules(spark, data_dir)
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational rows in Q4 2024, including the start and end dates."""
    return filters.filter_date_range(
        read_table(spark, data_dir, "sales_data"), _Q4_2024
    )


def exclude_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational rows outside Q4 2024, including those with a null date."""
    return filters.exclude_date_range(
        read_table(spark, data_dir, "sales_data"), _Q4_2024
    )


def filter_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows received in Q1 2025, through the end of its last day."""
    return filters.filter_calendar_days(
        read_table(spark, data_dir, "pos_export"), _Q1_2025, "received_at"
    )


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational rows with a non-null ID, date, time and quantity."""
    return filters.drop_invalid_rows(read_table(spark, data_dir, "sales_data")).passed


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the fact table to the sales schema, filling missing columns with null and dropping extra ones."""
    return columns.conform_columns(
        read_table(spark, data_dir, "fact_sales"), CLEAN_SALES
    )


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fact table to the warehouse schema, failing on a null in a required column."""
    return columns.enforce_schema(
        read_table(spark, data_dir, "fact_sales"), SNAPSHOT_STAR["fact_sales"]
    )


def anti_join_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational rows whose transaction ID is not yet in the fact table."""
    return merging.find_new_rows(
        read_table(spark, data_dir, "sales_data"),
        read_table(spark, data_dir, "fact_sales"),
    )


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned export, keeping the last row for each transaction."""
    return merging.keep_last(_read_keyed_export(spark, data_dir))


def count_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct transactions in the export."""
    return _read_keyed_export(spark, data_dir).agg(
        count_distinct("transaction_id").alias("transactions")
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the operational table and the cleaned export by column name; only export rows have a `row_seq`."""
    existing_df = normalize_date_time(read_table(spark, data_dir, "sales_data"))
    return merging.union_by_name(existing_df, _read_keyed_export(spark, data_dir))


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the processed sales by date, time and ID, with null dates and times last."""
    return ordering.sort_chronological(read_table(spark, data_dir, "processed_sales"))


def sort_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from all uploaded rows, sorted by its key."""
    return build_product_dimension(read_table(spark, data_dir, "bucket_rows"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest sales in the processed file."""
    return ordering.preview(
        read_table(spark, data_dir, "processed_sales"), ordering.nulls_last(SALE_ORDER)
    )
