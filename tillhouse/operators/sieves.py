"""Bloom filters that let rows unaffected by a keyed transform bypass its shuffle.

A typical load has few duplicates and updates few existing rows. The affected keys are found by shuffling only key
hashes, and added to a Bloom filter of bounded size. Only matching rows go through the transform, which compares
the actual keys, so false positives add work but never change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.operators.joins import (
    get_broadcast_threshold,
    join_unskewed,
    is_small_by_estimate,
)

Transform = Callable[[DataFrame], DataFrame]

_BYTES_PER_WORD = 48


def _word_index(key_hash: Column, word_count: int) -> Column:
    return shiftrightunsigned(key_hash, 18) % word_count


def _bit_mask(key_hash: Column) -> Column:
    """Build a mask from three bit positions, taken from the low 18 hash bits that `_word_index` ignores."""
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter on key columns, with no false negatives. `words` is always small enough to broadcast."""

    key: Sequence[str]
    words: DataFrame
    word_count: int

    @classmethod
    def of(
        cls, hashes: DataFrame, key: Sequence[str], materialize: Transform
    ) -> KeyBloomFilter:
        """Build a filter from the output of `hash_keys`.

        `materialize` must compute a DataFrame once and retain it while the filter is in use.
        """
        key_hash = col("hash")
        word_count = max(get_broadcast_threshold(hashes) // _BYTES_PER_WORD, 1)
        words = hashes.groupBy(_word_index(key_hash, word_count).alias("_word")).agg(
            bit_or(_bit_mask(key_hash)).alias("_bits")
        )
        return cls(key, materialize(words), word_count)

    def caught(self, df: DataFrame) -> DataFrame:
        """Return rows whose key matches the filter, including any false positives."""
        return self._side(df, caught=True)

    def apply(self, df: DataFrame, transform: Transform) -> DataFrame:
        """Apply `transform` to matching rows and pass the rest through. Scans `df` twice.

        `transform` must leave rows unchanged if their key was not added to the filter.
        """
        return self._side(df, caught=False).unionByName(transform(self.caught(df)))

    def _side(self, df: DataFrame, caught: bool) -> DataFrame:
        key_hash = col("_hash")
        indexed = df.withColumn("_hash", xxhash64(*self.key)).withColumn(
            "_word", _word_index(key_hash, self.word_count)
        )
        might_contain = (
            _bit_mask(key_hash).bitwiseAND(bitwise_not("_bits"))
        ).eqNullSafe(0)
        return (
            indexed.join(broadcast(self.words), "_word", "left")
            .filter(might_contain == caught)
            .select(*df.columns)
        )


def hash_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash each row's key into a `hash` column. Equal keys have equal hashes provided their types match."""
    return df.select(xxhash64(*key).alias("hash"))


def deduplicate_with_bloom_filter(
    df: DataFrame, key: Sequence[str], deduplicate: Transform, materialize: Transform
) -> DataFrame:
    """Apply `deduplicate` to keep one row per key, letting rows with unique keys bypass the shuffle.

    `df` is computed once using `materialize`, and the result is cheap to reread.
    """
    df = materialize(df)
    if is_small_by_estimate(df):
        return materialize(deduplicate(df))
    duplicate_hashes = hash_keys(df, key).groupBy("hash").count().filter("count > 1")
    return KeyBloomFilter.of(duplicate_hashes, key, materialize).apply(
        df, lambda caught: materialize(deduplicate(caught))
    )


def build_shared_key_filter(
    left: DataFrame, right: DataFrame, key: Sequence[str], materialize: Transform
) -> KeyBloomFilter:
    """Build a Bloom filter of the keys present in both DataFrames. Each must have one row per key."""
    shared_hashes = join_unskewed(
        hash_keys(left, key), hash_keys(right, key), ["hash"], "left_semi", small=False
    )
    return KeyBloomFilter.of(shared_hashes, key, materialize)
