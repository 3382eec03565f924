"""Pre-load validation jobs that separate a source's invalid rows from its valid rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import EXPORT_DATE_FORMATS
from tillhouse.operators.cleaning import DEFAULT_RULES, CleaningRules, quarantine
from tillhouse.operators.columns import conform_columns
from tillhouse.operators.filters import ValidationResult, drop_invalid_rows
from tillhouse.operators.merging import ARRIVAL_ORDER
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.star import (
    UNRESOLVED_KEY_REASONS,
    StarSchema,
    attach_surrogate_keys,
    normalize_date_time,
)
from tillhouse.periods import ANY_DATE
from tillhouse.plans.runs import (
    LoadReport,
    Source,
    read_operational_rows,
    read_raw_lines,
    get_source_name,
)
from tillhouse.quality.raw_export import summarize_date_coverage
from tillhouse.runtime import checkpoint_rows, run_concurrently
from tillhouse.schemas import LONG, RAW_SALES, TEXT, build_schema, get_column_types
from tillhouse.sources.raw_files import (
    RAW_DELIMITER,
    RawFiles,
    get_malformed_lines,
    read_raw_files,
)
from tillhouse.sources.rejects import set_aside
from tillhouse.sources.tables import TableLayout, StoredTable

VALID_LINES = TableLayout(
    build_schema(["row_seq"], row_seq=LONG, **get_column_types(RAW_SALES))
)
QUARANTINE = TableLayout(
    build_schema(
        ["row_seq", "reasons"],
        row_seq=LONG,
        reasons=TEXT,
        **get_column_types(RAW_SALES),
    )
)

_log = logging.getLogger(__name__)


def quarantine_export(
    spark: SparkSession,
    source: Source,
    target: str,
    passed: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> LoadReport:
    """Overwrite the table at `target` with lines that cannot be loaded as facts, and `passed` with the valid lines.

    Raw values are preserved. If the export has no line numbers, lines are numbered sequentially across its files.
    An unparseable record is quarantined without field values, and its raw text is written to the rejects.
    """
    raw_df = read_raw_lines(spark, source)
    tables = StoredTable.ensure(spark, passed, VALID_LINES), StoredTable.ensure(
        spark, target, QUARANTINE
    )
    if "fault" in raw_df.columns:
        raw_df = checkpoint_rows(raw_df)
        set_aside(get_malformed_lines(raw_df), target, get_source_name(spark, source))
        if raw_df.filter("source_file IS NULL").isEmpty():
            raw_df = (
                number_rows(raw_df, ARRIVAL_ORDER, "number")
                .drop("row_seq")
                .withColumnRenamed("number", "row_seq")
            )
    valid_df, invalid_df = quarantine(
        conform_columns(raw_df, RAW_SALES, ["row_seq"]), rules
    )
    writes = (
        partial(table.replace, df)
        for table, df in zip(tables, (valid_df, invalid_df.hint("rebalance")))
    )
    written_count, rejected_count = run_concurrently(spark, writes)
    return LoadReport(
        ANY_DATE,
        extracted=written_count + rejected_count,
        rejected=rejected_count,
        written=written_count,
    )


def read_validated_files(
    spark: SparkSession,
    source: str,
    rejects_path: str,
    delimiter: str | None = RAW_DELIMITER,
) -> RawFiles:
    """Read raw files, writing their rejected headers and malformed records as text under `rejects_path`."""
    files = read_raw_files(spark, source, delimiter)
    set_aside(
        get_malformed_lines(files.lines()), rejects_path, get_source_name(spark, source)
    )
    if rejected_files := files.refused_names():
        _log.warning("refused in %s: %s", source, ", ".join(rejected_files))
    return files


def export_day_coverage(
    spark: SparkSession, source: str, date_formats: Sequence[str] = EXPORT_DATE_FORMATS
) -> DataFrame:
    """Report the sales dates in each export file and which of the `date_formats` they use."""
    return summarize_date_coverage(
        read_raw_files(spark, source).records.filter("status IN ('ok', 'short')"),
        date_formats,
    )


def resolve_against_star(
    spark: SparkSession, source: Source, star: StarSchema, rejects_path: str
) -> ValidationResult:
    """Look up the four surrogate keys of each operational row, writing unresolved rows under `rejects_path`."""
    keyed_df = attach_surrogate_keys(
        normalize_date_time(read_operational_rows(spark, source)), star
    )
    result = drop_invalid_rows(
        checkpoint_rows(keyed_df.select("transaction_id", *UNRESOLVED_KEY_REASONS)),
        UNRESOLVED_KEY_REASONS,
    )
    set_aside(result.rejected, rejects_path, "unresolved")
    return result
