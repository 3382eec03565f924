"""Null-safe equi-joins with data skew handling."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

BROADCAST_SETTING = "spark.tillhouse.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_COMPRESSION_MARGIN = 32
_BYTES_PER_FIELD = 24
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_HOT_KEY_SHARE = 0.0002
_MAX_SALTS = 1024


def join_natural_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on columns named the same on both sides."""
    prefix = "_right_"
    while any(name.lower().startswith(prefix) for name in left.columns):
        prefix += "_"
    aliases = {name: prefix + name for name in on}
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(alias)) for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def get_broadcast_threshold(table: DataFrame) -> int:
    """Return the maximum size of a broadcast table, measured as the sum of `estimate_row_bytes`."""
    return int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def is_small_by_estimate(table: DataFrame) -> bool:
    """Check whether `table` is within Spark's auto-broadcast threshold and would fit even if highly compressed.

    Spark's size estimate ignores rows added by generators, which a checkpoint can also hide, so plans
    containing either always return False.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = table._jdf.queryExecution().optimizedPlan()
    if re.search(r"\b(Generate|LogicalRDD)\b", plan.treeString()):
        return False
    return int(plan.stats().sizeInBytes()) <= min(
        threshold, get_broadcast_threshold(table) // _COMPRESSION_MARGIN
    )


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the bytes that each row of `table` would occupy in a hash table."""
    lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    return sum(lengths, lit(_BYTES_PER_FIELD * len(table.columns)))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether `table` is within `spark.tillhouse.broadcastBytes`; if in doubt, a Spark job measures it."""
    return is_small_by_estimate(table) or (
        table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0
    ) <= get_broadcast_threshold(table)


def join_unskewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    small: bool | None = None,
) -> DataFrame:
    """Join two potentially large tables on a key that cannot be skewed, such as a unique id or its hash.

    Spark relies on the compressed size of a key column and could broadcast millions of ids. To prevent this,
    `right` is broadcast only if it passes `is_small_by_estimate` or the caller has measured it and set `small`.
    """
    if small is None and is_small_by_estimate(right):
        return join_natural_keys(left, right, on, how)
    return join_natural_keys(
        left, right.hint("broadcast" if small else "merge"), on, how
    )


def join_with_size_check(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Measure `right`, then call `join_unskewed`. Use when `right` is materialized and `left` is costly to shuffle."""
    return join_unskewed(left, right, on, how, fits_broadcast(right))


def _has_hot_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Build a predicate matching every key in over 0.02% of `rows`; at most 5,000 keys, including false positives."""
    hot_hashes = (
        rows.select(xxhash64(*on).alias("key"))
        .freqItems(["key"], _HOT_KEY_SHARE)
        .first()[0]
    )
    key_columns_sql = ", ".join(f"`{name}`" for name in on)
    return expr(
        f"xxhash64({key_columns_sql}) IN ({', '.join(f'{value}L' for value in hot_hashes or [0])})"
    )


def _join_salted(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    """Perform a salted join, spreading hot-key `rows` across salts and replicating their `table` rows per salt."""
    num_salts = min(
        16 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    salt = pmod(F.hash(spark_partition_id(), struct("*")), lit(num_salts))
    salted_rows = rows.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salted_table = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return join_natural_keys(
        salted_rows, salted_table.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with one or a few rows per key. Join key types must match.

    A small table is broadcast. Pass `small` to skip the size check when the table is bounded or has
    already been measured. For a large table, only the hot keys are broadcast, so rows with those keys
    avoid the shuffle and the remaining rows are distributed evenly.

    That split scans `rows` twice, a cost that would compound across chained lookups. If the plan of `rows`
    already contains a join, the hot keys are salted instead.
    """
    if fits_broadcast(table) if small is None else small:
        return join_natural_keys(rows, broadcast(table), on, how)
    is_hot = _has_hot_key(rows, on)
    if re.search(r"\bJoin\b", rows._jdf.queryExecution().optimizedPlan().treeString()):
        return _join_salted(rows, table, on, how, is_hot)
    hot_joined = join_natural_keys(
        rows.filter(is_hot), broadcast(table.filter(is_hot)), on, how
    )
    return hot_joined.unionByName(
        join_natural_keys(rows.filter(~is_hot), table.hint("merge"), on, how)
    )
