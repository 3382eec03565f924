"""Queries that load data into CSV files and read the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import clean_sales, get_keyed_sales
from tillhouse.operators.cursors import get_next_period
from tillhouse.operators.filters import filter_date_range
from tillhouse.operators.star import normalize_date_time
from tillhouse.periods import EMPTY_RANGE, DateRange
from tillhouse.plans import file_loads
from tillhouse.queries import staging
from tillhouse.queries.datasets import read_rules, read_table
from tillhouse.runtime import new_scratch_path
from tillhouse.schemas import CLEAN_SALES, PROCESSED_SALES
from tillhouse.sources.csv_files import read_typed_csv
from tillhouse.sources.csv_folders import CsvFolder
from tillhouse.sources.tables import TableLayout
from tillhouse.sources.targets import RAW_ARCHIVE, chronological_csv_layout, upsert_into

_PLAIN_CSV = TableLayout(CLEAN_SALES, file_format="csv")


def backfill_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the processed file from the raw export, overwriting 10 January to 2 March 2025."""
    source = staging.stage_raw_export_files(spark, data_dir)
    target = staging.stage_processed_file(spark, data_dir)
    file_loads.backfill_files(
        spark,
        source,
        target.path,
        "2025-01-10",
        "2025-03-02",
        read_rules(spark, data_dir),
    )
    return target.reopened().read()


def increment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load, adding the next day with sales to the processed file."""
    source = staging.stage_raw_export_files(spark, data_dir)
    target = staging.stage_processed_file(spark, data_dir)
    file_loads.increment_files(spark, source, target.path, read_rules(spark, data_dir))
    return target.reopened().read()


def increment_raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads, each appending one day from the landing folder to a new raw archive."""
    source = staging.stage_text_files(spark, data_dir, "landing_lines")
    target = new_scratch_path(spark, "archive")
    for _ in range(3):
        file_loads.increment_raw_append(spark, source, target)
    return CsvFolder(spark, target, RAW_ARCHIVE).read()


def export_sorted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the operational table in chronological order and return each row with its position in the files."""
    target = new_scratch_path(spark, "export")
    file_loads.export_sorted_csv(
        spark, read_table(spark, data_dir, "sales_data"), target
    )
    return file_loads.read_sorted_export(spark, target)


def target_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed sales from CSV, matching columns by header name and casting to the schema."""
    return read_typed_csv(
        spark, staging.stage_processed_csv_files(spark, data_dir), PROCESSED_SALES
    )


def _prepare_csv_target_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[CsvFolder, DataFrame]:
    """Return a new CSV target populated with the processed sales, and the cleaned export to write to it."""
    target = CsvFolder.create(spark, new_scratch_path(spark, "csv"), _PLAIN_CSV)
    target.replace(read_table(spark, data_dir, "processed_sales"))
    return target, clean_sales(
        read_table(spark, data_dir, "pos_export"), rules=read_rules(spark, data_dir)
    )


def csv_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully overwrite the processed sales CSV files with the cleaned export."""
    target, cleaned_df = _prepare_csv_target_and_batch(spark, data_dir)
    target.replace(cleaned_df)
    return target.read()


def csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned export to the processed sales CSV files without deduplicating."""
    target, cleaned_df = _prepare_csv_target_and_batch(spark, data_dir)
    target.append(cleaned_df)
    return target.read()


def replace_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace January 2025 in the processed sales with that month's rows from the operational table."""
    january = DateRange.parse("2025-01-01", "2025-01-31")
    target = CsvFolder.create(
        spark, new_scratch_path(spark, "csv"), chronological_csv_layout(CLEAN_SALES)
    )
    target.replace(read_table(spark, data_dir, "processed_sales"))
    batch_df = normalize_date_time(
        filter_date_range(read_table(spark, data_dir, "sales_data"), january)
    )
    upsert_into(target, batch_df, clearing=january)
    return target.read()


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored date that is no longer in the export, which leaves the processed file unchanged."""
    export_df = read_table(spark, data_dir, "pos_export")
    target = staging.stage_processed_file(spark, data_dir)
    target_dates_df, export_dates_df = (
        df.select("transaction_date").distinct()
        for df in (target.read(), get_keyed_sales(export_df))
    )
    missing_period = (
        get_next_period(target_dates_df.subtract(export_dates_df)) or EMPTY_RANGE
    )
    file_loads.backfill_files(
        spark, export_df, target.path, missing_period.start, missing_period.end
    )
    return target.reopened().read()
