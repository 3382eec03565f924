"""Detect gaps longer than 24 hours in each store's feed.

Deliveries more than 24 hours apart always fall on different dates, so only the first and last
delivery per store and day need to be stored, regardless of how many lines arrive in between.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, min_by, to_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.ids import normalize_id
from tillhouse.operators.columns import with_columns_evaluated_once
from tillhouse.schemas import LONG, TIMESTAMP_NTZ, TEXT, build_schema
from tillhouse.sources.tables import TableLayout, StoredTable
from tillhouse.storage import materialized
from tillhouse.streaming.runs import start_foreach_batch_query

FEED_GAPS = TableLayout(
    build_schema(
        store_id=TEXT,
        silent_from=TIMESTAMP_NTZ,
        resumed_at=TIMESTAMP_NTZ,
        lines_on_resume=LONG,
    )
)
_STORE_DAYS = TableLayout(
    build_schema(
        store_id=TEXT, first_at=TIMESTAMP_NTZ, first_lines=LONG, last_at=TIMESTAMP_NTZ
    ),
    partition=lambda: to_date("first_at"),
    by_calendar=True,
)


def _merge_daily_spans(spans_df: DataFrame) -> DataFrame:
    """Merge intraday delivery spans into one span per store and day."""
    by_start_df = spans_df.groupBy("store_id", "first_at").agg(
        F.sum("first_lines").alias("first_lines"), F.max("last_at").alias("last_at")
    )
    by_day_df = by_start_df.groupBy("store_id", to_date("first_at")).agg(
        F.min("first_at").alias("first_at"),
        min_by("first_lines", "first_at").alias("first_lines"),
        F.max("last_at").alias("last_at"),
    )
    return by_day_df.select(*_STORE_DAYS.schema.names)


def get_daily_delivery_spans(lines: DataFrame) -> DataFrame:
    """Return the first and last delivery times, and the first delivery's line count, per store and arrival date."""
    normalized_df = with_columns_evaluated_once(
        lines, {"store_id": normalize_id(col("store_id"))}
    )
    spans_df = normalized_df.dropna(subset=["store_id", "received_at"]).selectExpr(
        "store_id",
        "received_at AS first_at",
        "1L AS first_lines",
        "received_at AS last_at",
    )
    return _merge_daily_spans(spans_df)


def find_feed_gaps(daily_spans_df: DataFrame) -> DataFrame:
    """Find consecutive deliveries more than 24 hours apart in the output of `get_daily_delivery_spans`."""
    previous_delivery_at = lag("last_at").over(
        Window.partitionBy("store_id").orderBy("first_at")
    )
    intervals_df = daily_spans_df.select(
        "store_id",
        previous_delivery_at.alias("silent_from"),
        col("first_at").alias("resumed_at"),
        col("first_lines").alias("lines_on_resume"),
    )
    return intervals_df.filter("resumed_at > silent_from + INTERVAL 24 HOURS")


def update_feed_gaps(lines: DataFrame, batch_id: int, target: str) -> None:
    """Merge a micro-batch into the daily spans and recompute all gaps, since late data can split or close a gap.

    Line counts are additive, so each table records its last committed batch ID and skips replayed batches.
    """
    spark = lines.sparkSession
    gaps_table = StoredTable(spark, target, FEED_GAPS)
    spans_table = StoredTable.ensure(spark, f"{target}/store_days", _STORE_DAYS)
    if batch_id > spans_table.notes.get("batch_id", -1):
        with materialized(get_daily_delivery_spans(lines)) as batch_spans_df:
            partitions = spans_table.rows_per_partition(batch_spans_df)
            spans_table.replace(
                _merge_daily_spans(
                    spans_table.read(partitions).unionByName(batch_spans_df)
                ),
                partitions,
                batch_id=batch_id,
            )
    if batch_id > gaps_table.notes.get("batch_id", -1):
        gaps_table.replace(find_feed_gaps(spans_table.read()), batch_id=batch_id)


def stream_feed_gaps(
    lines: DataFrame, target: str, once: bool = False
) -> StreamingQuery:
    """Start a query that maintains the feed gaps table. Lines may arrive out of order."""
    StoredTable.ensure(lines.sparkSession, target, FEED_GAPS)
    return start_foreach_batch_query(
        lines, partial(update_feed_gaps, target=target), target, once
    )
