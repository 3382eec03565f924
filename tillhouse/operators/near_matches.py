"""An exact edit-distance similarity join that avoids comparing all pairs.

Each reference string is split into `max_edits + 1` segments, so any string within that distance
contains one segment unchanged, near its original position (Li et al., Pass-Join, 2011). When many
reference strings share a segment, it is removed from both sides, which cannot increase the distance
of a true match, and the remainder is segmented again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    length,
    levenshtein,
    substr,
    xxhash64,
)

from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.operators.merging import union_by_name
from tillhouse.runtime import checkpoint_rows

_BUCKET_LIMIT = 32


def _segment_alignments(max_edits: int) -> list[tuple[int, int, int]]:
    """List each (segment, shift, length difference) at which a reference segment can occur in a near match."""
    offsets = range(-max_edits, max_edits + 1)
    return [
        (segment, shift, length_diff)
        for segment in range(max_edits + 1)
        for shift in offsets
        for length_diff in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]


def _extract_segments(
    df: DataFrame, alignments: list[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """For each alignment, remove one segment from the `rest` column and hash it into `bucket`."""
    alignments_sql = ", ".join(
        f"struct({a} AS segment, {b} AS shift, {c} AS growth)" for a, b, c in alignments
    )
    remainder = col("rest")
    segment = col("segment")
    reference_length = col("length") - col("growth")

    def segment_offset(index: Column) -> Column:
        return (index * reference_length / num_segments).cast("int") + col("shift")

    start = segment_offset(segment)
    stop = segment_offset(segment + 1)
    exploded = df.withColumn("length", length(remainder)).selectExpr(
        "*", f"inline(array({alignments_sql}))"
    )
    return exploded.filter(
        (reference_length >= 0) & (start >= 0) & (stop <= col("length"))
    ).select(
        "text",
        xxhash64(
            "bucket",
            reference_length,
            segment,
            remainder.substr(start + 1, stop - start),
        ).alias("bucket"),
        concat(left(remainder, start), substr(remainder, stop + 1)).alias("rest"),
    )


def find_near_matches(
    probes: DataFrame, references: DataFrame, max_edits: int
) -> DataFrame:
    """Return all (`probe`, `stored`) string pairs within `max_edits` of each other, with their `edit_distance`.

    Both inputs must have a single string column. An edit inserts, deletes or substitutes one code point. A pair
    appears once per matching segment, so callers that only need the best match avoid shuffling every pair.
    """
    probes, references = (
        df.toDF("text")
        .dropna()
        .distinct()
        .selectExpr("text", "0L AS bucket", "text AS rest")
        for df in (probes, references)
    )
    num_segments, candidates = max_edits + 1, []
    while True:
        references = checkpoint_rows(
            _extract_segments(
                references,
                [(segment, 0, 0) for segment in range(num_segments)],
                num_segments,
            )
        )
        probes, small = _extract_segments(
            probes, _segment_alignments(max_edits), num_segments
        ), fits_broadcast(references)
        bucket_stats = references.groupBy("bucket").agg(
            count("*").alias("texts"), F.min(length("rest")).alias("left")
        )
        hot_buckets = checkpoint_rows(
            bucket_stats.filter(
                f"texts > {_BUCKET_LIMIT} AND left >= {num_segments}"
            ).select("bucket")
        )
        join_hot_buckets = partial(
            lookup,
            table=hot_buckets,
            on=["bucket"],
            small=small or fits_broadcast(hot_buckets),
        )
        reference_side = join_hot_buckets(references, how="left_anti").selectExpr(
            "bucket", "text AS stored"
        )
        probe_side = join_hot_buckets(probes, how="left_anti").selectExpr(
            "bucket", "text AS probe"
        )
        candidates.append(
            probe_side.join(
                reference_side.hint("broadcast" if small else "merge"), "bucket"
            )
        )
        if hot_buckets.isEmpty():
            break
        references = join_hot_buckets(references, how="left_semi")
        probes = checkpoint_rows(join_hot_buckets(probes, how="left_semi").distinct())
    scored_pairs = union_by_name(*candidates).select(
        "probe",
        "stored",
        levenshtein("probe", "stored", max_edits).alias("edit_distance"),
    )
    return scored_pairs.filter("edit_distance >= 0")
