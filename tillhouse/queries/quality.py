"""Data quality checks on the sources and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import to_operational_schema, get_latest_sales
from tillhouse.periods import DateRange
from tillhouse.quality import (
    dry_runs,
    gaps,
    products,
    raw_export,
    reconciliation,
    uploads,
)
from tillhouse.queries.datasets import (
    BACKFILL_PERIOD,
    read_rules,
    read_star,
    read_table,
)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw sales column: missing values, cardinality, length and most frequent value."""
    return raw_export.profile_columns(read_table(spark, data_dir, "pos_export"))


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transactions the POS sent more than once, and the row that deduplication keeps."""
    return raw_export.find_resent_transactions(
        read_table(spark, data_dir, "pos_export"), read_rules(spark, data_dir)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and delay of rows that arrived after their sales day ended, per day."""
    return raw_export.summarize_late_arrivals(read_table(spark, data_dir, "pos_export"))


def upload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for nulls and malformed values in the columns that the warehouse requires."""
    return uploads.check_uploads(read_table(spark, data_dir, "bucket_rows"))


def strict_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse each uploaded row's date and time, reporting any value that would fail the upload."""
    return uploads.parse_datetimes_or_null(read_table(spark, data_dir, "bucket_rows"))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by outcome in a dry run of a table backfill starting on 10 January 2025."""
    export_df = read_table(spark, data_dir, "pos_export")
    target_df = read_table(spark, data_dir, "sales_data")
    return dry_runs.count_line_outcomes(export_df, target_df, BACKFILL_PERIOD)


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions and columns that a table backfill starting on 10 January 2025 would change."""
    batch_df = get_latest_sales(
        read_table(spark, data_dir, "pos_export"),
        BACKFILL_PERIOD,
        read_rules(spark, data_dir),
    )
    return dry_runs.build_change_feed(
        read_table(spark, data_dir, "sales_data"), to_operational_schema(batch_df)
    )


def reconcile_table_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the September 2024 transactions that differ between the operational table and the star schema."""
    sales_df = read_table(spark, data_dir, "sales_data")
    september = DateRange.parse("2024-09-01", "2024-09-30")
    return reconciliation.reconcile_table_with_star(
        sales_df, read_star(spark, data_dir), september
    )


def reconcile_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the processed file with the operational table by day."""
    processed_df = read_table(spark, data_dir, "processed_sales")
    sales_df = read_table(spark, data_dir, "sales_data")
    return reconciliation.reconcile_file_with_table(processed_df, sales_df)


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each star schema dimension for duplicate members, unused members and orphaned facts."""
    return reconciliation.audit_star(read_star(spark, data_dir))


def store_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive days on which a store has no sales."""
    return gaps.find_missing_store_days(read_table(spark, data_dir, "sales_data"))


def line_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of daily line numbers missing from the operational table."""
    return gaps.find_missing_line_numbers(read_table(spark, data_dir, "sales_data"))


def size_price_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored prices against the price band for their cup size, per category."""
    return products.check_price_bands(read_table(spark, data_dir, "sales_data"))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unrecognized product name to the most likely product in the dimension."""
    return products.find_name_variants(
        read_table(spark, data_dir, "sales_data"),
        read_table(spark, data_dir, "dim_product"),
    )


def product_id_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group POS product ids into connected components linked by shared product names."""
    return products.group_connected_product_ids(
        read_table(spark, data_dir, "sales_data")
    )
