"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008), using built-in Spark functions.

Stopwords are common in prose but rare in menus or advertisements, so they are used as anchors. A signature is an
anchor plus the chain of content words that follows it. A fingerprint is a document's set of signatures.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.crowds import filter_multi_class_keys, with_class_id
from tillhouse.llm.expressions import let
from tillhouse.operators.components import component_roots
from tillhouse.operators.joins import lookup
from tillhouse.runtime import new_scratch_path
from tillhouse.storage import written

SIMILARITY_THRESHOLD = 0.8

# Articles, auxiliaries, conjunctions and prepositions, by language.
STOPWORDS = {
    "en": "a an and are as at be by for from had has have in is it of on or that the this to was were with",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich sind und von war zu",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotRules:
    """Signature extraction rules: chain every `distance`-th content word after an anchor, up to `chain_length` words.

    A gap with no anchors is skipped unless it has more than `max_gap` words or spans the whole text. In that case
    it is treated as content, such as a list or another language, and each of its words serves as an anchor.
    """

    anchors: frozenset[str] = frozenset(" ".join(STOPWORDS.values()).split())
    chain_length: int = 4
    distance: int = 1
    max_gap: int = 16


def spot_signatures(text: Column, rules: SpotRules = SpotRules()) -> Column:
    """Return a text's fingerprint: the sorted, distinct 64-bit hashes of its signatures.

    Words are lowercased runs of letters and digits. Chains may be truncated at the end of the text.
    The fingerprint is empty only if the text is null or has no words.
    """

    def is_anchor(word: Column) -> Column:
        return word.isin(sorted(rules.anchors))

    def hash_signature(anchor: Column, content: Column, chain_start: Column) -> Column:
        offsets = range(
            rules.distance - 1, rules.chain_length * rules.distance, rules.distance
        )
        return xxhash64(
            anchor, *(get(content, chain_start + offset) for offset in offsets)
        )

    def build_signatures(
        words: Column, content: Column, anchor_positions: Column
    ) -> Column:
        def get_gap_positions(pos: Column, i: Column) -> Column:
            start = coalesce(get(anchor_positions, i - 1) + 1, lit(0))
            is_content = (pos - start > rules.max_gap) | (
                (F.size(anchor_positions) == 0) & (pos > 0)
            )
            return when(is_content, sequence(start, pos - 1))

        gap_positions = flatten(
            array_compact(
                transform(
                    array_append(anchor_positions, F.size(words)), get_gap_positions
                )
            )
        )
        return concat(
            # Anchor i is preceded by i anchors, so its chain starts at index pos - i of the content words.
            transform(
                anchor_positions,
                lambda pos, i: hash_signature(get(words, pos), content, pos - i),
            ),
            transform(
                gap_positions,
                lambda pos: hash_signature(get(words, pos), words, pos + 1),
            ),
        )

    def extract_signatures(words: Column) -> Column:
        content = F.filter(words, lambda word: ~is_anchor(word))
        anchor_positions = array_compact(
            transform(words, lambda word, pos: when(is_anchor(word), pos))
        )
        return let(
            content,
            lambda content: let(
                anchor_positions,
                lambda positions: build_signatures(words, content, positions),
            ),
        )

    signatures = let(
        regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
        ),
        extract_signatures,
    )
    return sort_array(array_distinct(signatures))


def digest(fingerprint: Column) -> Column:
    """Return a fingerprint's SHA-256 digest as 64 hex digits. Digests match only if the signature sets are equal."""
    return sha2(fingerprint.cast("string"), 256)


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty."""
    total_size = F.size(left) + F.size(right)
    intersection_size = F.size(array_intersect(left, right))
    return let(
        intersection_size,
        lambda overlap: coalesce(try_divide(overlap, total_size - overlap), lit(1.0)),
    )


def length_partition(size: Column, threshold: float = SIMILARITY_THRESHOLD) -> Column:
    """Bucket set sizes so that sets with a similarity of at least `threshold` fall in the same or adjacent buckets."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return floor(
        log(greatest(size, lit(1))) / (_ROUNDING_TOLERANCE - math.log(threshold))
    )


def is_similar(
    left: Column, right: Column, threshold: float = SIMILARITY_THRESHOLD
) -> Column:
    """Check whether Jaccard similarity reaches `threshold`, skipping the intersection if the set sizes rule it out."""
    sizes = F.size(left), F.size(right)
    passes_length_filter = least(*sizes) >= (
        threshold - _ROUNDING_TOLERANCE
    ) * greatest(*sizes)
    return when(passes_length_filter, jaccard(left, right) >= threshold).otherwise(
        False
    )


def _min_overlap(left_size: Column, right_size: Column, threshold: float) -> Column:
    """Return the number of signatures that two sets of these sizes must share to reach `threshold`."""
    return (threshold / (1 + threshold) - _ROUNDING_TOLERANCE) * (
        left_size + right_size
    )


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index in which any two similar sets share a `key` where the smaller set is flagged `sought`.

    A key covers one signature in two adjacent length partitions. Each set's signatures are ranked by descending
    frequency, so the rarest of n shared signatures has a `rank` of at least n in both sets. Prefix filtering drops
    lower ranks, which keeps boilerplate out of the index and avoids pairing texts that share little but a template.
    """
    entries = signature_sets.select(
        "node",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    frequencies = entries.groupBy("signature").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "signature")
    size, rank = col("size"), col("rank")
    partition = length_partition(size, threshold)
    keys = array(xxhash64("signature", partition), xxhash64("signature", partition + 1))
    return (
        lookup(entries, frequencies, ["signature"], "inner")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(rank >= (threshold - _ROUNDING_TOLERANCE) * size)
        .withColumn("sought", rank >= _min_overlap(size, size, threshold))
        .select(explode(keys).alias("key"), "node", "size", "rank", "sought")
    )


def _pairs_with_min_node(postings: DataFrame) -> DataFrame:
    """Pair each set with the minimum `sought` node for each of its keys."""
    min_nodes = (
        postings.filter("sought").groupBy("key").agg(F.min("node").alias("other"))
    )
    return (
        lookup(postings, min_nodes, ["key"], "inner")
        .filter("node != other")
        .select("node", "other")
        .distinct()
    )


def _pairs_across_classes(
    postings: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Pair each set with the `sought` sets of other classes that share a key, if their ranks allow enough overlap.

    Within a key, `in_core` postings probe only non-core postings, while non-core postings probe both. To mitigate
    skew, both sides are salted into tiles and joined on tile pairs, so no single task processes all of a hot key.
    """
    join_keys = ["key", "by_core"]
    probes = postings.withColumnRenamed("in_core", "by_core")
    targets = postings.filter("sought").withColumn(
        "by_core", explode(lit([False, True]))
    )
    targets = targets.filter("NOT (in_core AND by_core)")

    def count_tiles(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(ceil(count("*") / tile_size).alias(count_col))

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = lookup(df, tile_counts, join_keys, "inner").withColumn(
            salt_col, pmod(xxhash64("node"), salt_col)
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    tile_counts = count_tiles(probes, "row").join(
        count_tiles(targets, "column").hint("merge"), join_keys
    )
    left = add_salt(probes, "row", "column").alias("one")
    right = add_salt(targets, "column", "row").alias("other")
    return (
        left.join(right.hint("merge"), [*join_keys, "row", "column"])
        .filter("one.class_id != other.class_id AND one.size >= other.size")
        .filter(
            least("one.rank", "other.rank")
            >= _min_overlap(col("one.size"), col("other.size"), threshold)
        )
        .selectExpr("one.node", "other.node AS other")
        .distinct()
    )


def _filter_similar_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    other_sets = signature_sets.selectExpr(
        "node AS other", "signatures AS other_signatures"
    )
    joined = lookup(
        lookup(pairs, signature_sets.select("node", "signatures"), ["node"]),
        other_sets,
        ["other"],
    )
    return joined.filter(
        is_similar(col("signatures"), col("other_signatures"), threshold)
    ).select("node", "other")


def similarity_classes(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    rules: SpotRules = SpotRules(),
    tile_size: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the minimum id in its connected component of similar fingerprints.

    Identical fingerprints, including empty ones, are collapsed into one node. The first pass compares each set with
    one representative per key, which resolves a large cluster of near-duplicates in linear time. The second pass
    compares only sets in different classes. The result matches an all-pairs comparison regardless of `tile_size`.
    A row with a null id is assigned a class only through an identical fingerprint.
    """
    scratch_dir = new_scratch_path(docs.sparkSession, "spotsigs")

    def materialize(df: DataFrame, name: str) -> DataFrame:
        return written(df, f"{scratch_dir}/{name}")

    fingerprints = docs.select(
        "doc_id", spot_signatures(col("text"), rules).alias("signatures")
    )
    fingerprints = materialize(
        fingerprints.withColumn("digest", digest(col("signatures"))), "signed"
    )
    signature_sets = fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("node"), first("signatures").alias("signatures")
    )
    signature_sets = materialize(signature_sets.dropna(), "sets")
    postings = materialize(_build_inverted_index(signature_sets, threshold), "postings")

    initial_pairs = materialize(_pairs_with_min_node(postings), "first-pairs")
    initial_roots = materialize(
        component_roots(
            _filter_similar_pairs(initial_pairs, signature_sets, threshold)
        ),
        "first-roots",
    )
    cross_class_pairs = _pairs_across_classes(
        filter_multi_class_keys(postings, initial_roots, scratch_dir),
        threshold,
        tile_size,
    )
    roots = component_roots(
        initial_roots.union(
            _filter_similar_pairs(
                materialize(cross_class_pairs, "open-pairs"), signature_sets, threshold
            )
        )
    )
    classes = with_class_id(signature_sets.select("digest", "node"), roots)
    return lookup(fingerprints.select("doc_id", "digest"), classes, ["digest"]).select(
        "doc_id", "class_id"
    )
