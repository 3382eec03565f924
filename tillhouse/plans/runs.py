"""Shared utilities for load jobs: source readers, load reports and catch-up runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.cleaning import (
    CleaningRules,
    get_keyed_sales,
    deduplicate_lines,
    split_unkeyed,
)
from tillhouse.operators.columns import with_columns_evaluated_once
from tillhouse.operators.cursors import Pace, get_next_period
from tillhouse.operators.filters import filter_date_range
from tillhouse.periods import DateRange
from tillhouse.schemas import SALES_FIELDS
from tillhouse.sources.raw_files import read_raw_export
from tillhouse.sources.rejects import set_aside
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.targets import OPERATIONAL_TABLE
from tillhouse.storage import Folder, materialized, scratch_store

# A path, or a DataFrame that the caller has read from another source, such as a database.
Source = str | DataFrame


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load run. Counts that a job does not collect are None.

    Attributes:
        period: The date range processed; None if a periodic load had nothing to load.
        extracted: Source rows in that date range.
        rejected: Rows rejected. An export file rejected in full counts as one.
        inserted: Rows inserted into the target.
        updated: Rows that replaced an existing row.
        written: Rows inserted or updated, when the database does not distinguish the two.
        stored: Distinct transactions in the target after the load.
        refused_files: The first files in a landing folder that were rejected in full.
    """

    period: DateRange | None = None
    extracted: int | None = None
    rejected: int | None = None
    inserted: int | None = None
    updated: int | None = None
    written: int | None = None
    stored: int | None = None
    refused_files: tuple[str, ...] = ()

    @property
    def caught_up(self) -> bool:
        return self.period is None


def read_raw_lines(
    spark: SparkSession, source: Source, *extra_required_columns: str
) -> DataFrame:
    """Read the raw export with its arrival order. A path must point to semicolon-delimited files with a header."""
    if isinstance(source, DataFrame):
        return source
    return read_raw_export(
        spark, source, required=["transaction_date", *extra_required_columns]
    )


def get_source_name(spark: SparkSession, source: Source) -> str:
    """Return the name under which a source's rejected rows are stored."""
    return "rows" if isinstance(source, DataFrame) else Folder(spark, source).uri()


def read_operational_rows(
    spark: SparkSession, source: Source, period: DateRange | None = None
) -> DataFrame:
    """Read the operational sales columns, optionally filtered to `period`. A path must point to a stored table."""
    if isinstance(source, DataFrame):
        df = source
    else:
        table = StoredTable(spark, source, OPERATIONAL_TABLE)
        df = table.read(
            None
            if period is None
            else table.partitions_between(period.start, period.end)
        )
    return (df if period is None else filter_date_range(df, period)).select(
        *SALES_FIELDS
    )


@contextmanager
def settled_batch(
    raw: DataFrame,
    period: DateRange,
    rules: CleaningRules,
    target: str | None,
    source: Source,
    first_wins: bool = False,
) -> Iterator[tuple[DataFrame, int]]:
    """Materialize the result of `deduplicate_lines` and yield its transactions and the rejected line count.

    If `target` is given, rejected lines are written under it before the load modifies any data.
    """
    with scratch_store(raw.sparkSession) as store:
        sales_df, unkeyed_df = split_unkeyed(
            deduplicate_lines(raw, period, rules, first_wins, store)
        )
        yield sales_df, set_aside(
            unkeyed_df, target, get_source_name(raw.sparkSession, source)
        )


@contextmanager
def pending_lines(
    raw: DataFrame, pending: DateRange, rules: CleaningRules
) -> Iterator[DataFrame]:
    """Materialize the raw lines whose date is within `pending` or null, in a single scan of the source.

    A periodic load both selects its dates and loads from this result, so the history is parsed only once.
    """
    dated_df = with_columns_evaluated_once(raw, {"_day": rules.day()})
    day = col("_day")
    with materialized(
        dated_df.filter(day.isNull() | pending.contains(day)).drop("_day")
    ) as pending_df:
        yield pending_df


def get_next_export_period(
    raw: DataFrame, pending: DateRange, cadence: Pace, rules: CleaningRules
) -> DateRange | None:
    """Return the next date range to load from the raw export, ignoring days on which no line has an ID."""
    return get_next_period(
        get_keyed_sales(raw, rules=replace(rules, locations={})), pending, cadence
    )


def catch_up(run_load: Callable[[], LoadReport]) -> list[LoadReport]:
    """Repeat a periodic load until it is caught up. Return the reports of all runs except the final no-op."""
    reports: list[LoadReport] = []
    while not (report := run_load()).caught_up:
        if reports and report.period == reports[-1].period:
            raise RuntimeError(
                f"loading {report.period} does not move the target forward"
            )
        reports.append(report)
    return reports
