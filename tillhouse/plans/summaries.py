"""Daily summary tables, refreshed incrementally by recomputing only the days a load affects."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.numbers import line_value, sales_aggregates
from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    to_operational_schema,
)
from tillhouse.periods import DateRange
from tillhouse.plans.runs import (
    LoadReport,
    Source,
    read_operational_rows,
    read_raw_lines,
    settled_batch,
)
from tillhouse.schemas import DATE, SALES_METRIC_TYPES, TEXT, build_schema
from tillhouse.sources.tables import TableLayout, StoredTable
from tillhouse.sources.targets import (
    OPERATIONAL_TABLE,
    sale_day,
    get_matching_rows,
    upsert_into,
)

LOCATION_SUMMARY = TableLayout(
    build_schema(transaction_date=DATE, store_location=TEXT, **SALES_METRIC_TYPES),
    key=("transaction_date", "store_location"),
    partition=sale_day,
)


def collect_distinct_dates(df: DataFrame) -> list[str | None]:
    """The distinct values of `transaction_date` as yyyy-MM-dd text; None stands for undated rows."""
    return [
        row[0]
        for row in df.select(sale_day())
        .distinct()
        .select(sale_day().cast("string"))
        .collect()
    ]


def summarize(sales_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Aggregate line count, units and revenue by the summary's key columns."""
    return sales_df.groupBy(*layout.key).agg(*sales_aggregates(line_value()))


def _write_summary(
    summary: StoredTable,
    metrics_df: DataFrame,
    replacing: Collection[str] | None,
    **metadata: object,
) -> int:
    """Write a summary. It consists of many small files, so repartition by date across all cores rather than by size."""
    repartitioned_df = metrics_df.repartition(
        summary.spark.sparkContext.defaultParallelism, sale_day()
    )
    staged = summary.stage(repartitioned_df, sizes={})
    summary.publish(staged, replacing, **metadata)
    return staged.row_count


def refresh_days(
    summary: StoredTable,
    sales_table: StoredTable,
    days: Collection[str | None],
    **metadata: object,
) -> None:
    """Recompute the given days of a summary from `sales_table`, removing groups that no longer have rows."""
    is_stale = sale_day().isin(
        [lit(day).cast("date") for day in days if day is not None]
    )
    is_stale = (
        is_stale | sale_day().isNull()
        if None in days
        else is_stale & sale_day().isNotNull()
    )
    partitions = summary.partitions_for(days)
    recomputed_df = summarize(
        sales_table.read(sales_table.partitions_for(days)).filter(is_stale),
        summary.layout,
    )
    _write_summary(
        summary,
        summary.read(partitions).filter(~is_stale).unionByName(recomputed_df),
        partitions,
        **metadata,
    )


def build_daily_summary(spark: SparkSession, source: Source, target: str) -> int:
    """Write metrics by day and location for the entire operational table and return the row count."""
    metrics_df = summarize(read_operational_rows(spark, source), LOCATION_SUMMARY)
    return _write_summary(
        StoredTable.ensure(spark, target, LOCATION_SUMMARY),
        metrics_df,
        replacing=None,
        stale_days=[],
    )


def backfill_table_and_summary(
    spark: SparkSession,
    source: Source,
    target: str,
    summary: str,
    start: str | date,
    end: str | date,
    rules: CleaningRules = DEFAULT_RULES,
) -> LoadReport:
    """Upsert a date range into the operational table and refresh its daily summary.

    The affected days are those of the batch and of the rows it replaces. The upsert overwrites those rows,
    so the days are first saved in the summary's metadata, where a rerun can recover them after a failure.
    """
    period = DateRange.parse(start, end)
    raw_df = read_raw_lines(spark, source)
    table = StoredTable(spark, target, OPERATIONAL_TABLE)
    summary_table = StoredTable(spark, summary, LOCATION_SUMMARY)
    with settled_batch(raw_df, period, rules, table.path, source) as (
        sales_df,
        rejected_count,
    ):
        affected_days = collect_distinct_dates(
            sales_df.select(sale_day()).union(
                get_matching_rows(table, sales_df).select(sale_day())
            )
        )
        stale_days = list({*affected_days, *summary_table.notes.get("stale_days", [])})
        if stale_days:
            summary_table.annotate(stale_days=stale_days)
        upsert_counts = upsert_into(table, to_operational_schema(sales_df, traced=True))
    if stale_days:
        refresh_days(summary_table, table, stale_days, stale_days=[])
    return LoadReport(period, rejected=rejected_count, **upsert_counts._asdict())
