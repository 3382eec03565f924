"""Setup and maintenance jobs for load targets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cursors import calendar_days
from tillhouse.operators.merging import keep_last
from tillhouse.operators.star import POS_STORE_KEY
from tillhouse.periods import DateRange
from tillhouse.schemas import PROCESSED_SALES, PRODUCT_TEXT_COLUMNS, TEXT, build_schema
from tillhouse.sources.csv_files import read_typed_csv, write_csv
from tillhouse.sources.csv_folders import CsvFolder
from tillhouse.sources.generator import generate_sales
from tillhouse.sources.raw_files import RAW_DELIMITER
from tillhouse.sources.rejects import read_rejects
from tillhouse.sources.stars import INCREMENTAL_STAR, SMART_STAR
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.targets import OPERATIONAL_TABLE, PROCESSED_FILE
from tillhouse.sources.text_files import LINE_KEY
from tillhouse.storage import materialized

# Table layouts for each kind of append-based target, keyed by path relative to the target.
_TARGET_KINDS = {
    "table": {"": OPERATIONAL_TABLE},
    "star": INCREMENTAL_STAR,
    "smart-star": SMART_STAR,
}


def import_processed_file(spark: SparkSession, source: str, target: str) -> int:
    """Create a processed file from cleaned CSV files and return its row count."""
    df = read_typed_csv(spark, source, PROCESSED_SALES, keep=LINE_KEY)
    with materialized(keep_last(df, order=LINE_KEY)) as sales:
        return CsvFolder.create(spark, target, PROCESSED_FILE).replace(sales)


def generate_export(
    spark: SparkSession,
    stores: str,
    catalogue: str,
    target: str,
    start: str | date,
    end: str | date,
    lines_per_day: int = 500,
    seed: int = 0,
) -> str:
    """Write a synthetic raw export, which any backfill can then load into a test environment.

    `stores` and `catalogue` are paths to CSV files with the store columns and the product text columns.
    """
    reference_dfs = (
        read_typed_csv(spark, path, build_schema(**dict.fromkeys(columns, TEXT)))
        for path, columns in (
            (stores, POS_STORE_KEY),
            (catalogue, PRODUCT_TEXT_COLUMNS),
        )
    )
    dates = calendar_days(spark, DateRange.parse(start, end), "transaction_date")
    write_csv(
        generate_sales(dates, *reference_dfs, lines_per_day, seed),
        target,
        RAW_DELIMITER,
    )
    return target


def compact_target(spark: SparkSession, target: str, kind: str) -> dict[str, object]:
    """Compact the small files created by appends and list expired directories.

    `kind` is table, star or smart-star. Expired directories are not deleted.
    """
    if kind not in _TARGET_KINDS:
        raise ValueError(
            f"the kind of target must be one of {', '.join(_TARGET_KINDS)}"
        )
    tables = [
        StoredTable(spark, f"{target}/{name}", layout)
        for name, layout in _TARGET_KINDS[kind].items()
    ]
    rows_moved = sum(table.compact() for table in tables)
    return {
        "rows_moved": rows_moved,
        "expired": [path for table in tables for path in table.expired_folders()],
    }


def show_rejects(spark: SparkSession, target: str) -> DataFrame:
    """Count a target's quarantined rows by source and reject reasons."""
    return (
        read_rejects(spark, target)
        .groupBy("source", "reasons")
        .count()
        .orderBy("source", "reasons")
    )
