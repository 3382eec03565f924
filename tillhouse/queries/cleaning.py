"""Queries that read and clean the raw export and the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tillhouse.operators import cleaning
from tillhouse.operators.ordering import preview
from tillhouse.plans import screening
from tillhouse.plans.runs import read_raw_lines
from tillhouse.queries import staging
from tillhouse.queries.datasets import EXPORT_PERIOD, read_rules, read_table
from tillhouse.runtime import new_scratch_path
from tillhouse.schemas import SALES_FIELDS
from tillhouse.sources import landing
from tillhouse.sources.raw_files import find_invalid_headers
from tillhouse.sources.tables import StoredTable


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the six-month export: cast types, make ids unique across days, map locations and convert prices."""
    return cleaning.clean_sales(
        read_table(spark, data_dir, "pos_export"),
        EXPORT_PERIOD,
        read_rules(spark, data_dir),
    )


def coerce_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's sale date, time and timestamp from any supported POS format."""
    lines = cleaning.with_sale_timestamp(read_table(spark, data_dir, "pos_export"))
    return lines.select("row_seq", "sale_date", "sale_time", "sold_at")


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that cannot be loaded as facts and return them with their rejection reasons."""
    target = new_scratch_path(spark, "quarantine")
    screening.quarantine_export(
        spark,
        read_table(spark, data_dir, "pos_export"),
        target,
        new_scratch_path(spark, "passed"),
    )
    return StoredTable(spark, target, screening.QUARANTINE).read()


def preview_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines of the raw export, unmodified."""
    return preview(
        read_table(spark, data_dir, "pos_export").select("row_seq", *SALES_FIELDS),
        ["row_seq"],
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export from semicolon-delimited files."""
    return read_raw_lines(
        spark, staging.stage_raw_export_files(spark, data_dir)
    ).select("row_seq", *SALES_FIELDS)


def csv_scan_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fields from all landing files, detecting each file's delimiter and header."""
    source = staging.stage_text_files(spark, data_dir, "landing_lines")
    validated_files = screening.read_validated_files(
        spark, source, new_scratch_path(spark, "rejects"), delimiter=None
    )
    return validated_files.records.filter("status != 'overlong'").select(
        "file_name", *SALES_FIELDS
    )


def till_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each POS export record with a status that flags those that would load misaligned or truncated."""
    source = staging.stage_text_files(spark, data_dir, "export_lines")
    return screening.read_validated_files(
        spark, source, new_scratch_path(spark, "rejects")
    ).numbered_records()


def export_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales dates and date formats found in each export file."""
    return screening.export_day_coverage(
        spark, staging.stage_text_files(spark, data_dir, "export_lines")
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's delimiter, header and field count mismatches, and whether it can be loaded."""
    return landing.check_files(read_table(spark, data_dir, "landing_lines"))


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's column names, stripped of padding, quotes and any byte-order mark."""
    headers = landing.read_headers(read_table(spark, data_dir, "landing_lines"))
    return headers.select(
        "file_name", posexplode("names").alias("column_no", "column_name")
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed files that are refused for lacking `transaction_date`, each with its header."""
    return find_invalid_headers(
        landing.read_headers(read_table(spark, data_dir, "landing_lines"))
    )
