"""Jobs that merge operational rows into the incremental star schema.

The five tables are committed separately: first the dimensions, then the facts. Both steps insert only
missing rows, so an interrupted run can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from tillhouse.functions.numbers import sum_money
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.columns import to_json_record
from tillhouse.operators.cursors import (
    DAILY,
    DEFAULT_START,
    QUARTERLY,
    Pace,
    calendar_days,
    date_range_after,
    get_next_period,
)
from tillhouse.operators.dimensions import (
    Dimension,
    attach_id,
    fill_missing_ids,
    find_new_members,
    get_next_id,
    assign_member_ids,
)
from tillhouse.operators.filters import REJECT_REASONS, filter_date_range
from tillhouse.operators.joins import join_unskewed
from tillhouse.operators.merging import union_by_name
from tillhouse.operators.star import DIMENSIONS, prepare_star_rows, with_star_columns
from tillhouse.periods import ANY_DATE, DateRange
from tillhouse.plans.runs import LoadReport, Source, catch_up, read_operational_rows
from tillhouse.runtime import checkpoint_rows, run_concurrently
from tillhouse.sources.rejects import set_aside
from tillhouse.sources.stars import DatabaseStar, StoredStar
from tillhouse.sources.tables import StoredTable
from tillhouse.storage import materialized

AnyStar = StoredStar | DatabaseStar

# The directory of a stored star schema (created if missing), or a star schema in a database.
StarTarget = str | DatabaseStar

# Source name for a star schema's rejects. It is fixed because a transaction's identity does not depend on its source.
OPERATIONAL_ROWS = "operational rows"

_ROWS_FOR_ONE_TASK = 200_000

_log = logging.getLogger(__name__)


class _Batch(NamedTuple):
    """Valid rows with their existing surrogate keys, rejected rows, and counts of both and of unresolved keys."""

    usable: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def extend_dimension(table: StoredTable, rows: DataFrame, dimension: Dimension) -> int:
    """Append the new members in `rows` to a dimension table and return the number inserted."""
    return table.append(find_new_members(rows, table.read(), dimension))


@contextmanager
def _resolve_batch(star: AnyStar, sales: DataFrame) -> Iterator[_Batch]:
    """Validate operational rows and look up their surrogate keys in one pass, materialized for the rest of the load."""
    df = with_star_columns(sales)
    observation = Observation()
    reasons = concat_matching_names(
        {reason: col(name).isNull() for name, reason in REJECT_REASONS.items()}
    )
    is_valid = col("reasons") == ""
    df = df.withColumn("reasons", reasons).withColumn(
        "record", when(~is_valid, to_json_record(df.columns))
    )
    for dimension in DIMENSIONS:
        df = attach_id(df, star.tables[dimension.name].read(), dimension)
    conditions = {
        "usable": is_valid,
        "rejected": ~is_valid,
        **{d.id: is_valid & col(d.id).isNull() for d in DIMENSIONS},
    }
    with materialized(
        df.observe(
            observation,
            *(count_if(cond).alias(name) for name, cond in conditions.items()),
        )
    ) as batch_df:
        yield _Batch(
            batch_df.filter(is_valid).drop("reasons", "record"),
            batch_df.filter(~is_valid),
            observation.get,
        )


def _add_members(
    star: AnyStar, batch: _Batch, dimension: Dimension, used_by_facts: int | None
) -> DataFrame:
    """Insert new dimension members, also skipping IDs used by facts so that orphaned facts never reference them."""
    table = star.tables[dimension.name]
    unmatched_df = batch.usable.filter(col(dimension.id).isNull())
    first_id = get_next_id(table.read(), dimension, used_by_facts)
    is_small = batch.counts[dimension.id] <= _ROWS_FOR_ONE_TASK
    return table.appended(
        assign_member_ids(unmatched_df, dimension, first_id, few=is_small)
    )


def _merge_batch(star: AnyStar, batch: _Batch) -> LoadReport:
    """Write rejects and new dimension members, then new facts. Dimensions with no new members are skipped."""
    dimensions_to_extend = [
        dimension for dimension in DIMENSIONS if batch.counts[dimension.id]
    ]
    used_ids = star.ids_used_by_facts() if dimensions_to_extend else {}
    steps = [
        partial(_add_members, star, batch, dimension, used_ids[dimension.id])
        for dimension in dimensions_to_extend
    ]
    valid_count = batch.counts["usable"]
    rejected_count = batch.counts["rejected"]
    facts_df = batch.usable
    if rejected_count:
        steps.append(partial(set_aside, batch.rejected, star.path, OPERATIONAL_ROWS))
    for dimension, new_members_df in zip(
        dimensions_to_extend, run_concurrently(star.spark, steps)
    ):
        facts_df = fill_missing_ids(facts_df, new_members_df, dimension)
    inserted_count = (
        star.add_facts(facts_df, batch.usable.select("transaction_id"))
        if valid_count
        else 0
    )
    return LoadReport(
        ANY_DATE,
        extracted=valid_count + rejected_count,
        rejected=rejected_count,
        inserted=inserted_count,
    )


def merge_sales(star: AnyStar, sales: DataFrame) -> LoadReport:
    """Insert new dimension members and facts from operational rows, and write invalid rows to the rejects."""
    with _resolve_batch(star, sales) as batch:
        return _merge_batch(star, batch)


def _open_star(spark: SparkSession, target: StarTarget) -> AnyStar:
    return (
        target if isinstance(target, DatabaseStar) else StoredStar.ensure(spark, target)
    )


def merge_table_into_star(
    spark: SparkSession, source: Source, target: StarTarget
) -> LoadReport:
    """Merge the entire operational table into the star schema."""
    sales = read_operational_rows(spark, source)
    return merge_sales(_open_star(spark, target), sales)


def backfill_star_bulk(
    spark: SparkSession,
    source: Source,
    target: StarTarget,
    start: str | date,
    end: str | date,
) -> LoadReport:
    """Merge a date range of the operational table into the star schema as one batch."""
    period = DateRange.parse(start, end)
    sales = read_operational_rows(spark, source, period)
    return replace(merge_sales(_open_star(spark, target), sales), period=period)


def increment_star(
    spark: SparkSession,
    source: Source,
    target: StarTarget,
    pace: Pace = DAILY,
    default_start: date = DEFAULT_START,
) -> LoadReport:
    """Merge the first day with valid rows after the latest fact date.

    A date that an interrupted run left in the dimension without facts does not count as loaded. If a
    day is skipped because all its rows are invalid, this run writes those rows to the rejects.
    """
    star = _open_star(spark, target)
    pending = date_range_after(star.latest_fact_date(), default_start)
    period = get_next_period(
        prepare_star_rows(read_operational_rows(spark, source, pending)).passed,
        pending,
        pace,
    )
    if period is None:
        return LoadReport()
    sales = read_operational_rows(spark, source, DateRange(pending.start, period.end))
    return replace(merge_sales(star, sales), period=period)


def catch_up_star(
    spark: SparkSession,
    source: Source,
    target: StarTarget,
    pace: Pace = QUARTERLY,
    default_start: date = DEFAULT_START,
) -> list[LoadReport]:
    """Run `increment_star` until the star schema has caught up with the operational table."""
    return catch_up(lambda: increment_star(spark, source, target, pace, default_start))


def _summarize_batch(batch: _Batch, star: AnyStar) -> DataFrame:
    """Aggregate a batch's line counts and amounts by date and merge outcome."""
    existing_ids_df = star.known_ids(batch.usable).withColumn(
        "outcome", lit("already_stored")
    )
    outcomes_df = union_by_name(
        join_unskewed(batch.usable, existing_ids_df, ["transaction_id"], "left").fillna(
            "inserted", ["outcome"]
        ),
        batch.rejected.withColumn("outcome", lit("rejected")),
    )
    return outcomes_df.groupBy(
        col("transaction_date").alias("load_date"), "outcome"
    ).agg(count("*").alias("lines"), F.sum("total_amount").alias("amount"))


def _merge_with_bisect_retry(
    spark: SparkSession, sales: DataFrame, target: StarTarget, period: DateRange
) -> Iterator[DataFrame]:
    """Merge `period` in one pass and yield its summary. On failure, retry each half separately."""
    star, summary_df = _open_star(spark, target), None
    try:
        with _resolve_batch(star, filter_date_range(sales, period)) as batch:
            summary_df = checkpoint_rows(_summarize_batch(batch, star))
            _merge_batch(star, batch)
    except (PySparkException, Py4JJavaError, OSError):
        _log.exception("merging %s into %s failed", period, target)
    else:
        yield summary_df
        return
    if period.day_count == 1:
        yield calendar_days(spark, period, "load_date").withColumn(
            "outcome", lit("failed")
        )
        if summary_df is not None:
            yield summary_df.replace("inserted", "failed", "outcome")
    else:
        for half in period.halves():
            yield from _merge_with_bisect_retry(spark, sales, target, half)


def backfill_star_daily(
    spark: SparkSession,
    source: Source,
    target: StarTarget,
    start: str | date,
    end: str | date,
) -> DataFrame:
    """Merge a date range without letting a failed day block the others, and return one report row per day.

    A range with no errors takes one pass rather than one per day; a failing range is bisected until the
    failing days are isolated. Each `load_date` has a `status` of 'loaded', 'empty' or 'failed', and an
    `extracted` count split into `rejected`, `already_stored` and `inserted`. A failed day inserts nothing,
    but reports the other counts if its rows could be read.
    """
    period = DateRange.parse(start, end)
    sales = read_operational_rows(spark, source, period)
    summaries = (
        list(_merge_with_bisect_retry(spark, sales, target, period))
        if period.day_count
        else []
    )
    date_spine_df = calendar_days(spark, period, "load_date").withColumns(
        {"outcome": lit("none"), "lines": lit(0), "amount": lit(0)}
    )
    outcome = col("outcome")
    line_count = col("lines")
    status = (
        when(bool_or(outcome == "failed"), "failed")
        .when(F.sum(line_count) == 0, "empty")
        .otherwise("loaded")
    )
    counts = [
        F.sum(when(outcome == name, line_count).otherwise(0)).alias(name)
        for name in ("rejected", "already_stored", "inserted")
    ]
    return (
        union_by_name(date_spine_df, *summaries)
        .groupBy("load_date")
        .agg(
            status.alias("status"),
            F.sum(line_count).alias("extracted"),
            *counts,
            sum_money(when(outcome == "inserted", col("amount"))).alias(
                "inserted_amount"
            ),
        )
    )
