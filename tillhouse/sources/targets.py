"""Layouts of the sales target tables, and the load modes used to write to them.

Every load mode expects a batch deduplicated by key and evaluates it several times, so materialize an
expensive batch first. An empty batch is a no-op.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.ids import extract_id_date_string
from tillhouse.operators.columns import conform_columns
from tillhouse.operators.joins import join_unskewed
from tillhouse.operators.merging import (
    TRANSACTION_KEY,
    arrival_order,
    find_new_rows,
    replace_date_range,
    upsert,
)
from tillhouse.operators.sieves import (
    KeyBloomFilter,
    Transform,
    hash_keys,
    build_shared_key_filter,
)
from tillhouse.periods import DateRange
from tillhouse.sources.tables import BatchStats, TableLayout, Table
from tillhouse.storage import scratch_store


def sale_day() -> Column:
    """Return the partition expression for tables partitioned by transaction date."""
    return col("transaction_date")


def _day_in_id() -> Column:
    return extract_id_date_string(col("transaction_id"))


def transaction_layout(schema: StructType) -> TableLayout:
    """Build a layout keyed by transaction and partitioned by its date column, falling back to the date in its ID.

    The two dates almost always match, so both date range scans and ID lookups prune to a few partitions.
    """
    partition = sale_day if "transaction_date" in schema.names else _day_in_id
    return TableLayout(
        schema,
        key=TRANSACTION_KEY,
        partition=partition,
        by_calendar=True,
        key_partition=_day_in_id,
    )


def chronological_csv_layout(schema: StructType) -> TableLayout:
    """Build a CSV layout with one row per transaction, sorted chronologically across files."""
    return replace(
        transaction_layout(schema), order=schemas.SALE_ORDER, file_format="csv"
    )


# Each row records its source line so that a stream cannot overwrite it with an older record.
OPERATIONAL_TABLE = transaction_layout(
    schemas.derive_schema(
        schemas.OPERATIONAL_SALES, source_file=schemas.TEXT, row_seq=schemas.LONG
    )
)
PROCESSED_FILE = chronological_csv_layout(schemas.PROCESSED_SALES)
RAW_ARCHIVE = TableLayout(
    schemas.ARCHIVED_SALES, partition=sale_day, by_calendar=True, file_format="csv"
)
SORTED_EXPORT = TableLayout(
    schemas.CLEAN_SALES, order=schemas.SALE_ORDER, file_format="csv"
)


class UpsertCounts(NamedTuple):
    """The number of keys inserted and updated by an upsert."""

    inserted: int = 0
    updated: int = 0


class _OverlapCounts(NamedTuple):
    """Target row counts per partition: scanned (`stored`), to update (`replaced`) and matched but kept (`newer`)."""

    stored: Counter[str]
    replaced: Counter[str]
    newer: Counter[str]
    newer_keys: DataFrame
    sieve: KeyBloomFilter | None

    def apply(self, df: DataFrame, transform: Transform) -> DataFrame:
        """Apply `transform` to `df`. It must only change rows whose key is in both the table and the batch."""
        return transform(df) if self.sieve is None else self.sieve.apply(df, transform)


def get_matching_rows(
    table: Table, batch: DataFrame, stats: BatchStats | None = None
) -> DataFrame:
    """Return the table rows whose key appears in the batch."""
    stats = stats or table.arrivals(batch)
    key = table.layout.key
    return join_unskewed(
        table.read_near(stats.sizes), batch.select(*key), key, "left_semi", stats.small
    )


def get_new_rows(
    table: Table, batch: DataFrame, stats: BatchStats, keys_df: DataFrame | None = None
) -> DataFrame:
    """Return the batch rows whose key is not in the table. `keys_df` is an optional cheaper source of the same keys.

    For a small batch, the table is first semi-joined to the batch's keys to avoid shuffling either side.
    """
    existing_df = (
        get_matching_rows(table, keys_df or batch, stats)
        if stats.small
        else table.read_near(stats.sizes)
    )
    return find_new_rows(batch, existing_df, table.layout.key, stats.small)


def _count_overlap(
    table: Table, compared_df: DataFrame, materialize: Transform | None
) -> _OverlapCounts:
    """Count target rows by `wins`: true if the batch replaces them, null if unmatched. Reads only keys.

    Pass `materialize` for a batch too large to broadcast, to persist the matched keys and build a Bloom filter.
    """
    key, wins = table.layout.key, col("wins")
    matched_key = (when(wins.isNotNull(), col(name)).alias(name) for name in key)
    outcomes_df = compared_df.select(
        table.partition().alias("_label"), wins, *matched_key
    )
    outcomes_df = materialize(outcomes_df) if materialize else outcomes_df
    counts = (
        outcomes_df.groupBy("_label")
        .agg(count("*"), count_if(wins), count_if(~wins))
        .collect()
    )
    stored, replaced, newer = (
        +Counter({row[0]: row[column] for row in counts}) for column in (1, 2, 3)
    )
    matched_hashes = hash_keys(outcomes_df.filter(wins.isNotNull()), key)
    bloom_filter = (
        KeyBloomFilter.of(matched_hashes, key, materialize)
        if materialize and (replaced or newer)
        else None
    )
    return _OverlapCounts(
        stored, replaced, newer, outcomes_df.filter(~wins), bloom_filter
    )


def _stage_and_publish(
    table: Table,
    df: DataFrame,
    stats: BatchStats,
    overlap: _OverlapCounts,
    replacing: Collection[str],
) -> None:
    existing_counts = overlap.stored if replacing else Counter()
    table.publish(table.stage(df, Counter(stats.sizes) + existing_counts), replacing)


def upsert_into(
    table: Table, batch: DataFrame, clearing: DateRange | None = None
) -> UpsertCounts:
    """Upsert a batch, rewriting only the partitions with matching keys and appending the remaining rows.

    With `clearing`, also delete all other rows in that date range from a date-partitioned table. An empty
    batch deletes nothing, since it is far more likely to mean a failed extract than a period with no sales.
    """
    key, batch = table.layout.key, conform_columns(batch, table.layout.schema)
    stats = table.arrivals(batch)
    if not stats.sizes:
        return UpsertCounts()
    keys_df = batch.select(*key, lit(True).alias("wins"))
    compared_df = join_unskewed(
        table.read_near(stats.sizes), keys_df, key, "left", stats.small
    )
    with scratch_store(table.spark) as materialize:
        overlap = _count_overlap(
            table, compared_df, None if stats.small or clearing else materialize
        )
        affected = overlap.replaced.keys() | (
            table.partitions_between(clearing.start, clearing.end) if clearing else ()
        )
        affected_df = table.read(
            affected - table.partitions_within(clearing) if clearing else affected
        )
        # Sorting evaluates its input twice, so materialize it to avoid parsing the text files again.
        existing_df = materialize(affected_df) if table.layout.order else affected_df
        if clearing is None:
            merged_df = overlap.apply(
                existing_df, lambda df: upsert(df, batch, key, stats.small)
            )
        else:
            merged_df = replace_date_range(
                existing_df, batch, clearing, key, stats.small
            )
        _stage_and_publish(table, merged_df, stats, overlap, affected)
    return UpsertCounts(
        sum(stats.sizes.values()) - overlap.replaced.total(), overlap.replaced.total()
    )


def upsert_newer_into(table: Table, batch: DataFrame) -> None:
    """Upsert rows that are new or arrived after the stored version, so replayed or out-of-order batches are safe."""
    key, batch = table.layout.key, conform_columns(batch, table.layout.schema)
    stats = table.arrivals(batch)
    arrival = struct(*arrival_order(batch))
    incoming_df = batch.select(*key, arrival.alias("offered"))
    joined_df = join_unskewed(
        table.read_near(stats.sizes), incoming_df, key, "left", stats.small
    )
    compared_df = joined_df.withColumn("wins", col("offered") > arrival)
    with scratch_store(table.spark) as materialize:
        overlap = _count_overlap(
            table, compared_df, None if stats.small else materialize
        )
        if sum(stats.sizes.values()) > overlap.newer.total():
            if overlap.newer:
                batch = overlap.apply(
                    batch,
                    lambda df: find_new_rows(df, overlap.newer_keys, key, stats.small),
                )
            merged_df = overlap.apply(
                table.read(overlap.replaced),
                lambda df: upsert(df, batch, key, stats.small),
            )
            _stage_and_publish(table, merged_df, stats, overlap, overlap.replaced)


def insert_absent_into(table: Table, batch: DataFrame) -> int:
    """Append the rows whose key is not in the table and return the number inserted.

    For a large batch, a Bloom filter limits the shuffle to rows that may already exist.
    """
    stats = table.arrivals(batch)
    if not stats.sizes:
        return 0
    if stats.small or not table.folders():
        return table.append(get_new_rows(table, batch, stats), stats.sizes)
    key = table.layout.key
    batch = conform_columns(batch, table.layout.schema)
    existing_df = table.read_near(stats.sizes)
    with scratch_store(table.spark) as materialize:
        bloom_filter = build_shared_key_filter(batch, existing_df, key, materialize)
        new_df = bloom_filter.apply(
            batch,
            lambda df: find_new_rows(
                df, bloom_filter.caught(existing_df), key, small=False
            ),
        )
        return table.append(new_df, stats.sizes)
