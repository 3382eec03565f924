"""Load jobs for the operational table. These jobs never delete transactions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.ids import id_day
from tillhouse.functions.numbers import line_value, sum_money
from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    to_operational_schema,
    get_keyed_sales,
)
from tillhouse.operators.cursors import (
    DAILY,
    DEFAULT_START,
    QUARTERLY,
    Pace,
    date_bounds,
    date_range_after,
    get_pending_range,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.merging import keep_last, union_by_name
from tillhouse.periods import ANY_DATE, EMPTY_RANGE, DateRange, date_literal
from tillhouse.plans.runs import (
    LoadReport,
    Source,
    catch_up,
    get_next_export_period,
    pending_lines,
    read_raw_lines,
    settled_batch,
)
from tillhouse.runtime import checkpoint_rows
from tillhouse.sources.raw_files import read_raw_files
from tillhouse.sources.tables import StoredTable
from tillhouse.sources.targets import (
    OPERATIONAL_TABLE,
    insert_absent_into,
    get_matching_rows,
    upsert_into,
)


def _upsert_period(
    table: StoredTable,
    raw_df: DataFrame,
    source: Source,
    period: DateRange,
    rules: CleaningRules,
) -> LoadReport:
    with settled_batch(raw_df, period, rules, table.path, source) as (
        sales_df,
        rejected_count,
    ):
        upsert_counts = upsert_into(table, to_operational_schema(sales_df, traced=True))
    return LoadReport(period, rejected=rejected_count, **upsert_counts._asdict())


def backfill_table(
    spark: SparkSession,
    source: Source,
    target: str,
    start: str | date,
    end: str | date,
    rules: CleaningRules = DEFAULT_RULES,
) -> LoadReport:
    """Upsert a date range of the raw export. The last line of each transaction overwrites all its values."""
    period = DateRange.parse(start, end)
    raw_df = read_raw_lines(spark, source)
    table = StoredTable.ensure(spark, target, OPERATIONAL_TABLE)
    return _upsert_period(table, raw_df, source, period, rules)


def insert_new_transactions(
    spark: SparkSession,
    source: Source,
    target: str,
    start: str | date,
    end: str | date,
    rules: CleaningRules = DEFAULT_RULES,
) -> LoadReport:
    """Insert the first line of each new transaction in a date range. Existing rows are never updated."""
    period = DateRange.parse(start, end)
    raw_df = read_raw_lines(spark, source)
    table = StoredTable.ensure(spark, target, OPERATIONAL_TABLE)
    with settled_batch(raw_df, period, rules, table.path, source, first_wins=True) as (
        sales_df,
        rejected_count,
    ):
        inserted_count = insert_absent_into(
            table, to_operational_schema(sales_df, traced=True)
        )
    return LoadReport(period, rejected=rejected_count, inserted=inserted_count)


@contextmanager
def _periodic_load(
    spark: SparkSession,
    source: Source,
    target: str,
    rules: CleaningRules,
    pace: Pace,
    default_start: date,
) -> Iterator[Callable[[], LoadReport]]:
    """Yield a function that loads the next period and can be called repeatedly without rereading the export."""
    raw_df = read_raw_lines(spark, source)
    table = StoredTable.ensure(spark, target, OPERATIONAL_TABLE)
    pending = get_pending_range(table.read_latest(), default_start)

    def load_next_period(pending_df: DataFrame) -> LoadReport:
        nonlocal pending
        if (period := get_next_export_period(pending_df, pending, pace, rules)) is None:
            return LoadReport()
        report = _upsert_period(table, pending_df, source, period, rules)
        pending = date_range_after(period.end)
        return report

    with pending_lines(raw_df, pending, rules) as pending_df:
        yield partial(load_next_period, pending_df)


def increment_table(
    spark: SparkSession,
    source: Source,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    pace: Pace = DAILY,
    default_start: date = DEFAULT_START,
) -> LoadReport:
    """Upsert the export's first day after the table's latest date, starting at `default_start` if the table is empty.

    Late-arriving lines for earlier days are handled by `backfill_late_days`.
    """
    with _periodic_load(spark, source, target, rules, pace, default_start) as run_load:
        return run_load()


def catch_up_table(
    spark: SparkSession,
    source: Source,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    pace: Pace = QUARTERLY,
    default_start: date = DEFAULT_START,
) -> list[LoadReport]:
    """Repeat the `increment_table` load until the table has caught up, reading the export only once."""
    with _periodic_load(spark, source, target, rules, pace, default_start) as run_load:
        return catch_up(run_load)


def load_landing_folder(
    spark: SparkSession, source: str, target: str, rules: CleaningRules = DEFAULT_RULES
) -> LoadReport:
    """Upsert a folder of CSV files with mixed layouts, keeping the last duplicate by file name, then line order."""
    files = read_raw_files(spark, source, delimiter=None)
    table = StoredTable.ensure(spark, target, OPERATIONAL_TABLE)
    report = _upsert_period(table, files.lines(), source, ANY_DATE, rules)
    return replace(
        report,
        rejected=report.rejected - files.refused.count(),
        refused_files=files.refused_names(),
    )


def backfill_late_days(
    spark: SparkSession,
    source: Source,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Rerun the upsert for previously loaded days that have lines received after the table's latest date.

    The source must have a `received_at` column. Returns one row per affected `sale_date`, with its
    `late_lines` count, its `inserted` and `updated` transaction counts, and its revenue before and after.
    """
    raw_df = read_raw_lines(spark, source, "received_at")
    table = StoredTable(spark, target, OPERATIONAL_TABLE)
    watermark = date_bounds(table.read_latest()).first().last_date
    date_col = "transaction_date"
    loaded_range = EMPTY_RANGE if watermark is None else DateRange(end=watermark)

    is_late = col("received_at").cast("date") > date_literal(loaded_range.end)
    late_df = get_keyed_sales(
        raw_df.filter(is_late), loaded_range, replace(rules, locations={})
    )
    stale_days_df = checkpoint_rows(
        late_df.groupBy(date_col).agg(count("*").alias("late_lines"))
    )

    def filter_to_stale_days(df: DataFrame) -> DataFrame:
        return lookup(df, stale_days_df, [date_col], "left_semi", small=True)

    batch_df = checkpoint_rows(
        to_operational_schema(
            keep_last(
                filter_to_stale_days(get_keyed_sales(raw_df, loaded_range, rules))
            ),
            traced=True,
        )
    )
    partitions = table.rows_per_partition(stale_days_df)
    before_df = table.read(partitions)
    replaced_df = get_matching_rows(table, batch_df)
    upsert_into(table, batch_df)

    audit_df = union_by_name(
        stale_days_df,
        batch_df.select(date_col, lit(1).alias("loaded")),
        replaced_df.select(
            id_day(col("transaction_id")).alias(date_col), lit(1).alias("replaced")
        ),
        filter_to_stale_days(before_df).select(date_col, line_value().alias("before")),
        filter_to_stale_days(table.read(partitions)).select(
            date_col, line_value().alias("after")
        ),
    )
    return audit_df.groupBy(col(date_col).alias("sale_date")).agg(
        F.sum("late_lines").alias("late_lines"),
        (count("loaded") - count("replaced")).alias("inserted"),
        count("replaced").alias("updated"),
        sum_money("before").alias("revenue_before"),
        sum_money("after").alias("revenue_after"),
    )
