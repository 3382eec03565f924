"""Synthetic sales based on the operational table's dates, stores, products and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cursors import date_bounds, date_spine
from tillhouse.operators.star import POS_STORE_KEY
from tillhouse.periods import ANY_DATE
from tillhouse.plans.runs import read_operational_rows
from tillhouse.plans.table_loads import backfill_table
from tillhouse.queries.datasets import read_rules, read_table
from tillhouse.runtime import checkpoint_rows, new_scratch_path
from tillhouse.schemas import PRODUCT_TEXT_COLUMNS
from tillhouse.sources import generator


def generate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seeded raw rows for every day in the operational table's date range, at about its daily volume."""
    sales_df = read_table(spark, data_dir, "sales_data")
    dates_df = checkpoint_rows(date_spine(date_bounds(sales_df), "transaction_date"))
    stores_df = sales_df.select(*POS_STORE_KEY).dropna()
    products_df = (
        read_table(spark, data_dir, "dim_product")
        .select(*PRODUCT_TEXT_COLUMNS)
        .dropna()
    )
    return generator.generate_sales(
        dates_df,
        stores_df,
        products_df,
        lines_per_day=sales_df.count() // max(dates_df.count(), 1),
    )


def backfill_generated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new operational table with cleaned synthetic sales for a test environment."""
    synthetic_df = generate_sales(spark, data_dir)
    target = new_scratch_path(spark, "table")
    backfill_table(
        spark,
        synthetic_df,
        target,
        ANY_DATE.start,
        ANY_DATE.end,
        read_rules(spark, data_dir),
    )
    return read_operational_rows(spark, target)
