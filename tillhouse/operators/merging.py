"""Deduplication and load modes. Each load mode combines a target and a batch into the new target."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from tillhouse.operators.filters import exclude_date_range
from tillhouse.operators.joins import join_unskewed
from tillhouse.periods import DateRange

TRANSACTION_KEY = ("transaction_id",)
ARRIVAL_ORDER = ("source_file", "row_seq")


def arrival_order(rows: DataFrame) -> list[str]:
    """Return the columns that sort raw lines by arrival: `source_file`, if present, then `row_seq`."""
    return [name for name in ARRIVAL_ORDER if name in rows.columns or name == "row_seq"]


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Keep one row per key, using an aggregate instead of a window so duplicates are combined before the shuffle."""
    non_key_struct = struct(*(name for name in rows.columns if name not in key))
    deduplicated = rows.groupBy(*key).agg(
        agg_func(non_key_struct, struct(*order)).alias("_kept")
    )
    return deduplicated.select(*key, "_kept.*").select(*rows.columns)


def keep_last(
    rows: DataFrame, key: Sequence[str] = TRANSACTION_KEY, order: Sequence[str] = ()
) -> DataFrame:
    """Return the last row per key by `order` (default: arrival order). Nulls are not filled from earlier rows."""
    return _deduplicate_by_key(max_by, rows, key, order or arrival_order(rows))


def keep_first(
    rows: DataFrame, key: Sequence[str] = TRANSACTION_KEY, order: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key by `order` (default: arrival order)."""
    return _deduplicate_by_key(min_by, rows, key, order or arrival_order(rows))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_new_rows(
    batch: DataFrame,
    target: DataFrame,
    key: Sequence[str] = TRANSACTION_KEY,
    small: bool | None = None,
) -> DataFrame:
    """Return batch rows whose key is not in the target. Only the target's keys are read, and broadcast if `small`."""
    return join_unskewed(batch, target.select(*key), key, "left_anti", small)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str] = TRANSACTION_KEY,
    small: bool | None = None,
) -> DataFrame:
    """Replace matching target rows with batch rows and insert the rest. The batch must have one row per key.

    Set `small` if the batch keys are known to fit in a broadcast, which avoids shuffling the target.
    """
    return union_by_name(find_new_rows(target, batch, key, small), batch)


def replace_date_range(
    target: DataFrame,
    batch: DataFrame,
    period: DateRange,
    key: Sequence[str] = TRANSACTION_KEY,
    small: bool | None = None,
) -> DataFrame:
    """Drop all target rows in `period`, including dates missing from the batch, then upsert the batch."""
    return upsert(exclude_date_range(target, period), batch, key, small)
