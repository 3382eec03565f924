"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are scanned once. Later steps use only each document's id and fingerprint, and any number of exact duplicates
are collapsed into a single node before the similarity search.
"""

from __future__ import annotations

from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from xxhash import xxh64_digest

from tillhouse.llm.batches import map_texts
from tillhouse.llm.pigeonring import find_near_duplicate_edges
from tillhouse.operators.components import component_roots
from tillhouse.operators.joins import join_unskewed, join_with_size_check, lookup
from tillhouse.runtime import new_scratch_path
from tillhouse.storage import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_digest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time.
    A text shorter than `shingle_words` words forms a single shingle; a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, text, "long")


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, so all texts with no words share
    a component. A row with a null id takes the component of documents with an identical fingerprint, or has a null
    `component_id` if there are none.
    """
    scratch_dir = new_scratch_path(docs.sparkSession, "simhash")
    fingerprints = docs.select(
        col("doc_id").cast("long"), simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = written(fingerprints, f"{scratch_dir}/fingerprints")
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("copies")
    )
    nodes = written(nodes.dropna(), f"{scratch_dir}/nodes")
    node_roots = join_unskewed(
        nodes,
        component_roots(find_near_duplicate_edges(nodes, max_distance, scratch_dir)),
        ["node"],
        "left",
    )
    roots = node_roots.filter("copies > 1 OR root IS NOT NULL").selectExpr(
        "fingerprint", "coalesce(root, node) AS root"
    )
    return lookup(
        fingerprints, written(roots, f"{scratch_dir}/roots"), ["fingerprint"]
    ).selectExpr("doc_id", "fingerprint", "coalesce(root, doc_id) AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the minimum id in each component unchanged.

    Rows with the same id, including null, are kept or dropped together, and are deduplicated on id and text.
    """
    doc_flags = (
        simhash_components(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id <=> component_id) AS stays"),
            expr("count(*) > 1 AS repeated"),
        )
    )
    flagged_ids = written(
        doc_flags.filter("repeated OR NOT stays"),
        new_scratch_path(docs.sparkSession, "near-copies"),
    )
    unique_docs = join_with_size_check(
        docs, flagged_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_ids = flagged_ids.filter("stays").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_with_size_check(
            docs, duplicate_ids, ["doc_id"], "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )
