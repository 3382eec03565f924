"""A Bloom filter of stored transaction ids, persisted as a table so it can scale beyond one machine.

Each id sets a few bits in a single 64-bit word (a blocked Bloom filter; Putze et al., 2007). The filter is
built with a grouped `bit_or` and probed with a join on the word index, which is uniformly distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from tillhouse.operators.joins import join_unskewed
from tillhouse.runtime import checkpoint_rows
from tillhouse.schemas import LONG, build_schema
from tillhouse.sources.tables import TableLayout, StoredTable

ID_FILTER = TableLayout(build_schema(["word_no", "bits"], word_no=LONG, bits=LONG))

# One 16-byte row per five ids costs 3.2 bytes per id and gives a false positive rate of about 1%.
_IDS_PER_WORD = 5
_BITS_PER_ID = 6


def _word_index(word_count: int) -> Column:
    return pmod(xxhash64("transaction_id"), lit(word_count))


def _bit_mask() -> Column:
    """Build an id's bit mask, taking each bit position from six bits of a second hash."""
    positions = (
        f"shiftright(xxhash64('bits', transaction_id), {6 * i}) & 63"
        for i in range(_BITS_PER_ID)
    )
    return expr(" | ".join(f"shiftleft(1L, int({position}))" for position in positions))


def write_id_filter(facts: DataFrame, target: str) -> StoredTable:
    """Build a Bloom filter sized for the ids in `facts` and overwrite `target` with it."""
    word_count = facts.count() // _IDS_PER_WORD + 1
    words = facts.groupBy(_word_index(word_count).alias("word_no")).agg(
        bit_or(_bit_mask()).alias("bits")
    )
    table = StoredTable.ensure(facts.sparkSession, target, ID_FILTER)
    table.replace(words, word_count=word_count)
    return table


def probe_id_filter(df: DataFrame, id_filter: StoredTable) -> DataFrame:
    """Add a `maybe_stored` flag, which is false only for transactions that are definitely new."""
    indexed = df.withColumn("word_no", _word_index(id_filter.notes["word_count"]))
    joined = join_unskewed(indexed, id_filter.read(), ["word_no"], "left")
    return joined.select(
        *df.columns,
        col("bits")
        .bitwiseAND(_bit_mask())
        .eqNullSafe(_bit_mask())
        .alias("maybe_stored"),
    )


def confirm_stored_ids(probed: DataFrame, facts: DataFrame) -> DataFrame:
    """Add an exact `is_stored` flag, joining only the possible matches from `probe_id_filter` to `facts`."""
    probed = checkpoint_rows(probed)
    stored_ids = facts.select("transaction_id", lit(True).alias("is_stored"))
    checked_candidates = join_unskewed(
        probed.filter("maybe_stored"), stored_ids, ["transaction_id"], "left"
    )
    definitely_new = probed.filter("NOT maybe_stored")
    return checked_candidates.unionByName(
        definitely_new, allowMissingColumns=True
    ).fillna(False, ["is_stored"])
