"""High-water marks and pending date ranges for incremental loads.

The high-water mark is derived from the target rather than stored, so it cannot drift from the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    lit,
    sequence,
    size,
    struct,
    when,
)

from tillhouse.periods import ANY_DATE, EMPTY_RANGE, ONE_DAY, DateRange, date_literal

# Start date for incremental loads of the table and the star schema when the target is empty.
DEFAULT_START = date(2025, 1, 1)


@dataclass(frozen=True)
class Pace:
    """Batch size and gap handling for an incremental load.

    Attributes:
        days: Maximum number of days to load per run.
        skip_gaps: Whether to skip days without sales. If False, such a day stalls the load
            until a backfill advances the target past it.
    """

    days: int = 1
    skip_gaps: bool = True

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError("a run must load at least one day")


DAILY = Pace()
QUARTERLY = Pace(days=92)


def date_bounds(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Return one row with the `first_date` and `last_date` of `column`, both null if it has no dates."""
    return df.agg(F.min(column).alias("first_date"), F.max(column).alias("last_date"))


def date_spine(ranges_df: DataFrame, output_column: str) -> DataFrame:
    """Explode each row into one row per day from `first_date` to `last_date`, dropping reversed ranges."""
    first_date = col("first_date")
    last_date = col("last_date")
    dates = when(first_date <= last_date, sequence(first_date, last_date))
    return ranges_df.withColumn(output_column, explode(dates)).drop(
        "first_date", "last_date"
    )


def calendar_days(
    spark: SparkSession, period: DateRange, output_column: str
) -> DataFrame:
    """Return one row for each day in `period`."""
    calendar_date = date_add(date_literal(period.start), col("id").cast("int"))
    return spark.range(period.day_count).select(calendar_date.alias(output_column))


def date_range_after(
    latest_date: date | None, default_start: date = date.min
) -> DateRange:
    """Return the possibly empty range after `latest_date`. If it is None, start at `default_start`."""
    if latest_date == date.max:
        return EMPTY_RANGE
    return DateRange(default_start if latest_date is None else latest_date + ONE_DAY)


def get_pending_range(target: DataFrame, default_start: date = date.min) -> DateRange:
    """The `days_after` the target's latest `transaction_date`."""
    return date_range_after(date_bounds(target).first().last_date, default_start)


def get_next_period(
    source: DataFrame, pending_range: DateRange = ANY_DATE, cadence: Pace = DAILY
) -> DateRange | None:
    """Return the next range to load: the earliest source dates in `pending_range`, or None if there are none."""
    transaction_date = col("transaction_date")
    dates_df = (
        source.select(transaction_date)
        .filter(pending_range.contains(transaction_date))
        .distinct()
    )
    dates = [
        row[0]
        for row in dates_df.orderBy(transaction_date).limit(cadence.days).collect()
    ]
    if dates and not cadence.skip_gaps:
        start_date = dates[0] if pending_range == ANY_DATE else pending_range.start
        dates = [day for day in dates if (day - start_date).days < cadence.days]
    return DateRange(dates[0], dates[-1]) if dates else None


def load_cursor(
    source: DataFrame, target: DataFrame, default_start: date | None = None
) -> DataFrame:
    """One row that compares the `transaction_date` of a target with that of its source.

    An empty target resumes at `default_start`, or else at the source's first date. The source is
    reduced to a count per day first, so the list that is searched is no longer than the calendar.
    """
    transaction_date = col("transaction_date")
    daily_counts_df = (
        source.groupBy(transaction_date)
        .agg(F.count("*").alias("lines"))
        .filter(transaction_date.isNotNull())
    )
    high_water_mark_df = target.agg(F.max(transaction_date).alias("loaded_through"))
    summary_df = daily_counts_df.unionByName(
        high_water_mark_df, allowMissingColumns=True
    ).agg(
        F.min(transaction_date).alias("source_first"),
        F.max(transaction_date).alias("source_last"),
        F.max("loaded_through").alias("loaded_through"),
        collect_list(struct(transaction_date, "lines")).alias("days"),
    )
    initial_date = (
        col("source_first") if default_start is None else date_literal(default_start)
    )
    cursor_df = summary_df.withColumn(
        "next_date", coalesce(date_add("loaded_through", 1), initial_date)
    )
    pending = F.filter("days", lambda entry: entry.transaction_date >= col("next_date"))
    progress_columns = {
        "next_sales_date": array_min(pending.transaction_date),
        "pending_days": size(pending).cast("long"),
        "pending_rows": aggregate(
            pending.lines, lit(0).cast("long"), lambda acc, count: acc + count
        ),
        "caught_up": size(pending) == 0,
    }
    return cursor_df.withColumns(progress_columns).drop("days")
