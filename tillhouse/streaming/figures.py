"""Streaming queries that maintain sales aggregates."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import line_value, sales_aggregates
from tillhouse.functions.times import duration_hour, to_timestamp_ntz
from tillhouse.operators.cleaning import DEFAULT_RULES, CleaningRules, get_keyed_sales
from tillhouse.operators.merging import keep_last
from tillhouse.plans.summaries import collect_distinct_dates, refresh_days
from tillhouse.schemas import (
    DATE,
    INT,
    LONG,
    TIMESTAMP_NTZ,
    MONEY,
    SALES_METRIC_TYPES,
    TEXT,
    build_schema,
)
from tillhouse.sources.tables import TableLayout, StoredTable
from tillhouse.sources.targets import sale_day, transaction_layout, upsert_newer_into
from tillhouse.storage import materialized
from tillhouse.streaming.runs import start_foreach_batch_query


def _day_of_hour() -> Column:
    return to_date("hour_start")


HOURLY_METRICS = TableLayout(
    build_schema(
        ["hour_start"], store_id=TEXT, hour_start=TIMESTAMP_NTZ, **SALES_METRIC_TYPES
    ),
    key=("store_id", "hour_start"),
    partition=_day_of_hour,
    by_calendar=True,
    key_partition=_day_of_hour,
)
CATEGORY_TOTALS = TableLayout(
    build_schema(transaction_date=DATE, product_category=TEXT, **SALES_METRIC_TYPES),
    key=("transaction_date", "product_category"),
    partition=sale_day,
    by_calendar=True,
)
_AGGREGATED_LINES = transaction_layout(
    build_schema(
        ["transaction_id"],
        transaction_id=TEXT,
        row_seq=LONG,
        transaction_date=DATE,
        product_category=TEXT,
        transaction_qty=INT,
        unit_price=MONEY,
    )
)


def aggregate_hourly_metrics(sales: DataFrame) -> DataFrame:
    """Aggregate operational rows (batch or streaming) into line count, units and revenue per store and clock hour."""
    hour_start = to_timestamp_ntz(
        col("transaction_date"), duration_hour(col("transaction_time")) * 3600
    )
    timestamped_df = sales.dropna(subset=["transaction_date", "transaction_time"])
    return timestamped_df.groupBy("store_id", hour_start.alias("hour_start")).agg(
        *sales_aggregates(line_value())
    )


def add_hourly_figures(sales: DataFrame, batch_id: int, target: str) -> None:
    """Add a micro-batch's hourly metrics to the affected date partitions, recording the batch ID to skip replays."""
    table = StoredTable(sales.sparkSession, target, HOURLY_METRICS)
    if batch_id > table.notes.get("batch_id", -1):
        with materialized(aggregate_hourly_metrics(sales)) as batch_metrics_df:
            partitions = table.rows_per_partition(batch_metrics_df)
            by_store_hour = (
                table.read(partitions)
                .unionByName(batch_metrics_df)
                .groupBy(*HOURLY_METRICS.key)
            )
            totals_df = by_store_hour.agg(
                *(F.sum(name).alias(name) for name in SALES_METRIC_TYPES)
            )
            table.publish(
                table.stage(totals_df, partitions), partitions, batch_id=batch_id
            )


def stream_hourly_figures(
    sales: DataFrame, target: str, once: bool = False
) -> StreamingQuery:
    """Start a query that maintains `aggregate_hourly_metrics` results in a table, without using streaming state."""
    StoredTable.ensure(sales.sparkSession, target, HOURLY_METRICS)
    return start_foreach_batch_query(
        sales, partial(add_hourly_figures, target=target), target, once
    )


def recount_days(
    lines: DataFrame, _batch_id: int, target: str, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Upsert the latest version of each transaction and recompute the totals for the micro-batch's dates.

    Recomputing instead of applying deltas keeps the update idempotent when a batch is replayed.
    """
    spark = lines.sparkSession
    totals_table = StoredTable(spark, target, CATEGORY_TOTALS)
    lines_table = StoredTable.ensure(
        spark, f"{target}/counted_lines", _AGGREGATED_LINES
    )
    sales_df = get_keyed_sales(lines, rules=replace(rules, locations={}))
    with materialized(
        keep_last(sales_df.select(*_AGGREGATED_LINES.schema.names))
    ) as latest_df:
        if affected_dates := collect_distinct_dates(latest_df):
            upsert_newer_into(lines_table, latest_df)
            refresh_days(totals_table, lines_table, affected_dates)


def stream_category_totals(
    lines: DataFrame,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    once: bool = False,
) -> StreamingQuery:
    """Start a query that maintains daily category totals from raw lines. Corrections supersede earlier values."""
    StoredTable.ensure(lines.sparkSession, target, CATEGORY_TOTALS)
    return start_foreach_batch_query(
        lines, partial(recount_days, target=target, rules=rules), target, once
    )
