"""Queries that load the operational table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import to_operational_schema
from tillhouse.operators.star import normalize_date_time
from tillhouse.plans import summaries, table_loads
from tillhouse.plans.runs import read_operational_rows
from tillhouse.queries import staging
from tillhouse.queries.datasets import (
    BACKFILL_PERIOD,
    EXPORT_PERIOD,
    read_rules,
    read_table,
)
from tillhouse.runtime import new_scratch_path
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.targets import upsert_into


def backfill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw export from 10 January 2025 onward and return the operational table."""
    source = staging.stage_raw_export_files(spark, data_dir)
    target = staging.stage_operational_table(spark, data_dir).path
    rules = read_rules(spark, data_dir)
    table_loads.backfill_table(
        spark, source, target, BACKFILL_PERIOD.start, BACKFILL_PERIOD.end, rules
    )
    return read_operational_rows(spark, target)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first record of each new transaction and return the operational table."""
    source = read_table(spark, data_dir, "pos_export")
    target = staging.stage_operational_table(spark, data_dir).path
    rules = read_rules(spark, data_dir)
    table_loads.insert_new_transactions(
        spark, source, target, EXPORT_PERIOD.start, EXPORT_PERIOD.end, rules
    )
    return read_operational_rows(spark, target)


def increment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load for the next day with sales and return the operational table."""
    source = staging.stage_raw_export_files(spark, data_dir)
    target = staging.stage_operational_table(spark, data_dir).path
    table_loads.increment_table(spark, source, target, read_rules(spark, data_dir))
    return read_operational_rows(spark, target)


def catch_up_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new operational table incrementally, accepting all POS time formats, and return it."""
    source = read_table(spark, data_dir, "pos_export")
    target = new_scratch_path(spark, "table")
    table_loads.catch_up_table(
        spark, source, target, read_rules(spark, data_dir, flexible_times=True)
    )
    return read_operational_rows(spark, target)


def load_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all files in the landing folder and return the operational table."""
    source = staging.stage_text_files(spark, data_dir, "landing_lines")
    target = staging.stage_operational_table(spark, data_dir).path
    table_loads.load_landing_folder(spark, source, target, read_rules(spark, data_dir))
    return read_operational_rows(spark, target)


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the days with late-arriving records and return the load metrics for each day."""
    source = read_table(spark, data_dir, "pos_export")
    target = staging.stage_operational_table(spark, data_dir).path
    return table_loads.backfill_late_days(
        spark, source, target, read_rules(spark, data_dir)
    )


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 20 January to 28 February 2025 and return the refreshed daily summary per location."""
    source = read_table(spark, data_dir, "pos_export")
    target = staging.stage_operational_table(spark, data_dir).path
    summary_path = new_scratch_path(spark, "summary")
    rules = read_rules(spark, data_dir)
    summaries.build_daily_summary(spark, target, summary_path)
    summaries.backfill_table_and_summary(
        spark, source, target, summary_path, "2025-01-20", "2025-02-28", rules
    )
    return StoredTable(spark, summary_path, summaries.LOCATION_SUMMARY).read()


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the processed sales by transaction ID and return the operational table."""
    table = staging.stage_operational_table(spark, data_dir)
    upsert_into(
        table,
        to_operational_schema(
            normalize_date_time(read_table(spark, data_dir, "processed_sales"))
        ),
    )
    return read_operational_rows(spark, table.path)
