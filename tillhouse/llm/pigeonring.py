"""Hamming-distance similarity join on 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of `distance + 1` segments. If two fingerprints differ in at most `distance` bits,
there is a starting segment from which every chain of n consecutive segments stays within its proportional
threshold of n * distance / (distance + 1) differing bits, which rounds down to n - 1.

Join keys are built from the chain's prefix. A chain of n segments has at most n - 1 differing half-segments,
so the rest must match, and each possible set of matching halves forms one key. Candidate pairs that share a key
are filtered on the rest of the chain before the full Hamming distance is computed. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, expr

from tillhouse.llm.crowds import filter_multi_class_keys
from tillhouse.llm.executors import ship_library
from tillhouse.operators.components import component_roots
from tillhouse.operators.joins import lookup
from tillhouse.storage import written

_MAX_KEYED_SEGMENTS = 5


@dataclass(frozen=True)
class Ring:
    """The segment layout of a fingerprint for a given maximum Hamming `distance`."""

    distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.distance < 32:
            raise ValueError("the distance must be from 0 to 31 bits")

    @property
    def segments(self) -> int:
        """The number of segments."""
        return self.distance + 1

    def halves(self, start: int, length: int) -> list[int]:
        """Return the bit mask of each half-segment in a chain."""
        n_halves = 2 * self.segments
        indices = (i % n_halves for i in range(2 * start, 2 * (start + length)))
        return [
            (1 << 64 * (i + 1) // n_halves) - (1 << 64 * i // n_halves) for i in indices
        ]

    def key_masks(self, start: int, length: int) -> Iterator[int]:
        """Yield a chain's join key masks. A pair within the chain's thresholds matches on at least one of them."""
        half_masks = self.halves(start, length)
        for differing in combinations(range(2 * length), length - 1):
            if all(half >= 2 * rank for rank, half in enumerate(differing, 1)):
                yield sum(
                    mask
                    for half, mask in enumerate(half_masks)
                    if half not in differing
                )

    def keyed_length(self, n_fingerprints: int) -> int:
        """Return the shortest prefix length with keys selective enough for `n_fingerprints`, or the maximum allowed."""
        lengths = range(1, min(self.segments, _MAX_KEYED_SEGMENTS) + 1)
        return next(
            (
                n
                for n in lengths
                if 2 ** (32 * (n + 1) / self.segments) * 8 >= n_fingerprints
            ),
            lengths[-1],
        )

    def chain_masks(self) -> np.ndarray:
        """Return the bit masks of all chains shorter than the full ring, indexed by [threshold, start segment]."""
        starts = range(self.segments)
        return np.array(
            [
                [sum(self.halves(start, n)) for start in starts]
                for n in range(1, self.segments)
            ],
            np.uint64,
        )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each (`left`, `right`) pair using vectorized union-find and return the updated `roots`."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _spanning_edges(cells: pa.Table, ring: Ring) -> pa.RecordBatch:
    """Return a spanning forest (fewer edges than rows) that connects the near-duplicates within each cell."""
    cell, start, node, fingerprint = (column.to_numpy() for column in cells.columns)
    fingerprint = fingerprint.view(np.uint64)
    chain_masks = ring.chain_masks()
    roots = np.arange(len(cell))
    rows = np.arange(len(cell))
    cell_ends = np.searchsorted(cell, cell, "right")
    for offset in count(1):
        rows = rows[rows + offset < cell_ends[rows]]
        if not len(rows):
            break
        left = rows[roots[rows] != roots[rows + offset]]
        diff_bits = fingerprint[left] ^ fingerprint[left + offset]
        for threshold, masks in enumerate(chain_masks):
            is_candidate = np.bitwise_count(diff_bits & masks[start[left]]) <= threshold
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= ring.distance]
        roots = _union_pairs(roots, left, left + offset)
    is_non_root = node != node[roots]
    return pa.record_batch(
        {"node": node[is_non_root], "other": node[roots][is_non_root]}
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows so that no cell spans two batches. The input must be sorted by cell."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        cells = table["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield table[:last_cell_start]
        pending = table[last_cell_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _explode_chain_keys(nodes: DataFrame, ring: Ring, length: int) -> DataFrame:
    """Explode each node into one row per join `key` of its `length`-segment chains, with the chain's `start`."""
    mask_structs = ", ".join(
        f"struct({start} AS start, {np.uint64(mask).view(np.int64)}L AS mask)"
        for start in range(ring.segments)
        for mask in ring.key_masks(start, length)
    )
    return nodes.selectExpr(
        "node", "fingerprint", f"inline(array({mask_structs}))"
    ).selectExpr(
        "xxhash64(start, mask, fingerprint & mask) AS key",
        "start",
        "node",
        "fingerprint",
    )


def _find_edges_in_cells(df: DataFrame, ring: Ring) -> DataFrame:
    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_spanning_edges(table, ring) for table in _rebatch_by_cell(batches))

    cells = (
        df.select("cell", "start", "node", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(find_partition_edges, "node long, other long")


def _tile_skewed_keys(skewed_rows: DataFrame, tile_size: int) -> DataFrame:
    """Assign a `cell` to each pair of a key's tiles, except core-core pairs, and replace `node` with its `class_id`."""
    tile_counts = skewed_rows.groupBy("key").agg(
        ceil(count_if("in_core") / tile_size).alias("core_tiles"),
        ceil(count_if(~col("in_core")) / tile_size).alias("stray_tiles"),
    )
    return (
        lookup(skewed_rows, tile_counts, ["key"])
        .selectExpr(
            "*",
            "if(in_core, stray_tiles, 0) + pmod(xxhash64(fingerprint), if(in_core, core_tiles, stray_tiles)) AS own",
            "explode(sequence(0, stray_tiles + if(in_core, 0, core_tiles) - 1)) AS met",
        )
        .withColumns(
            {
                "cell": expr("xxhash64(key, least(own, met), greatest(own, met))"),
                "node": col("class_id"),
            }
        )
    )


def find_near_duplicate_edges(
    nodes: DataFrame,
    distance: int,
    scratch_dir: str,
    tile_size: int = 1024,
    prefix_length: int | None = None,
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within Hamming `distance`.

    `nodes` must have one `node` per distinct `fingerprint`. Intermediate tables are written to `scratch_dir`.
    Skewed keys with more than `tile_size` fingerprints are split into tiles, so no task holds a large cluster of
    near-duplicates. Edges within tiles connect most of a cluster; only the remaining nodes are compared across tiles.
    `tile_size` and `prefix_length` affect the execution plan but not the resulting components.
    """
    ship_library(nodes.sparkSession)
    ring = Ring(distance)
    keyed = _explode_chain_keys(
        nodes, ring, prefix_length or ring.keyed_length(nodes.count())
    )
    skewed_keys = (
        keyed.groupBy("key")
        .agg(ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    skewed_keys = written(skewed_keys, f"{scratch_dir}/crowded")
    if skewed_keys.isEmpty():
        return _find_edges_in_cells(keyed.withColumnRenamed("key", "cell"), ring)
    tiled = lookup(keyed, skewed_keys, ["key"])
    salted = tiled.withColumn(
        "cell", expr("xxhash64(key, pmod(xxhash64(key, fingerprint), tiles))")
    )
    roots = written(
        component_roots(_find_edges_in_cells(salted, ring)), f"{scratch_dir}/tile-roots"
    )
    skewed_rows = filter_multi_class_keys(
        tiled.filter("tiles > 1").drop("tiles"), roots, scratch_dir
    )
    return _find_edges_in_cells(_tile_skewed_keys(skewed_rows, tile_size), ring).union(
        roots
    )
