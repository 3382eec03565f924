"""Jobs that write to a directory of CSV files."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillhouse.operators.cleaning import DEFAULT_RULES, CleaningRules
from tillhouse.operators.columns import with_columns_evaluated_once
from tillhouse.operators.cursors import DAILY, Pace, get_next_period, get_pending_range
from tillhouse.operators.filters import REJECT_REASONS, filter_date_range
from tillhouse.operators.star import normalize_date_time
from tillhouse.periods import DateRange
from tillhouse.plans.runs import (
    LoadReport,
    Source,
    get_next_export_period,
    read_operational_rows,
    pending_lines,
    read_raw_lines,
    settled_batch,
    get_source_name,
)
from tillhouse.schemas import SALES_FIELDS
from tillhouse.sources.csv_files import positions_to_row_numbers, file_position
from tillhouse.sources.csv_folders import CsvFolder
from tillhouse.sources.raw_files import read_raw_files
from tillhouse.sources.rejects import set_aside
from tillhouse.sources.targets import (
    PROCESSED_FILE,
    RAW_ARCHIVE,
    SORTED_EXPORT,
    upsert_into,
)


def _replace_period(
    csv_folder: CsvFolder,
    raw_df: DataFrame,
    source: Source,
    period: DateRange,
    rules: CleaningRules,
) -> LoadReport:
    with settled_batch(raw_df, period, rules, csv_folder.path, source) as (
        sales,
        rejected_count,
    ):
        changes = upsert_into(csv_folder, sales, clearing=period)
    return LoadReport(period, rejected=rejected_count, **changes._asdict())


def backfill_files(
    spark: SparkSession,
    source: Source,
    target: str,
    start: str | date,
    end: str | date,
    rules: CleaningRules = DEFAULT_RULES,
) -> LoadReport:
    """Overwrite a date range in the processed file with cleaned rows from the raw export.

    The target is created if absent, and keeps one row per transaction in chronological order.
    """
    period = DateRange.parse(start, end)
    raw_df = read_raw_lines(spark, source)
    csv_folder = CsvFolder.ensure(spark, target, PROCESSED_FILE)
    report = _replace_period(csv_folder, raw_df, source, period, rules)
    # After a non-empty batch, the period contains only the batch rows, so its files need not be reparsed.
    loaded_count = report.inserted + report.updated
    return replace(
        report,
        stored=loaded_count
        + (
            csv_folder.read_outside(period) if loaded_count else csv_folder.read()
        ).count(),
    )


def increment_files(
    spark: SparkSession,
    source: Source,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    pace: Pace = DAILY,
) -> LoadReport:
    """Load the first export date after the processed file's latest date, or the earliest on the initial run."""
    raw_df = read_raw_lines(spark, source)
    csv_folder = CsvFolder.ensure(spark, target, PROCESSED_FILE)
    pending_range = get_pending_range(csv_folder.read_latest())
    with pending_lines(raw_df, pending_range, rules) as lines:
        if (
            period := get_next_export_period(lines, pending_range, pace, rules)
        ) is None:
            return LoadReport()
        return _replace_period(csv_folder, lines, source, period, rules)


def increment_raw_append(
    spark: SparkSession,
    source: str,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    pace: Pace = DAILY,
) -> LoadReport:
    """Append the next day from a landing directory to a raw archive, cleaning only the date column.

    The latest archived date is the watermark and each day is appended atomically, so a retry cannot duplicate it.
    Overlong lines, lines without a date and rejected files are quarantined.
    """
    raw_files = read_raw_files(spark, source, delimiter=None)
    archive = CsvFolder.ensure(spark, target, RAW_ARCHIVE)
    pending_range = get_pending_range(archive.read_latest())
    with pending_lines(raw_files.lines(), pending_range, rules) as lines:
        reasons = coalesce("fault", lit(REJECT_REASONS["transaction_date"]))
        rejected_df = lines.filter(rules.day().isNull()).withColumn("reasons", reasons)
        rejected_count = (
            set_aside(rejected_df, archive.path, get_source_name(spark, source))
            - raw_files.refused.count()
        )
        dated_df = with_columns_evaluated_once(lines, {"transaction_date": rules.day()})
        period = get_next_period(dated_df, pending_range, pace)
        inserted_count = (
            None
            if period is None
            else archive.append(filter_date_range(dated_df, period))
        )
    return LoadReport(
        period,
        rejected=rejected_count,
        inserted=inserted_count,
        refused_files=raw_files.refused_names(),
    )


def export_sorted_csv(spark: SparkSession, source: Source, target: str) -> int:
    """Export the operational table chronologically, overwriting any previous export, and return the row count.

    Reading the files in `target` in filename order preserves the sort order.
    """
    sales = normalize_date_time(read_operational_rows(spark, source))
    return CsvFolder.ensure(spark, target, SORTED_EXPORT).replace(sales)


def read_sorted_export(spark: SparkSession, target: str) -> DataFrame:
    """Read the current export with its declared schema, adding each row's `row_position` in the files."""
    df = (
        CsvFolder(spark, target, SORTED_EXPORT)
        .read()
        .withColumn("row_position", file_position())
    )
    return positions_to_row_numbers(df, "row_position").select(
        "row_position", *SALES_FIELDS
    )
