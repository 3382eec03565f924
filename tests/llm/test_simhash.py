"""Tests for SimHash clustering, using brute-force pairwise comparison as the reference."""

from __future__ import annotations

import random
from itertools import combinations, combinations_with_replacement

import pytest
from xxhash import xxh64_intdigest

from tests.llm.brute_force import reference_component_ids
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
)
from tests.samples import make_df, sort_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.datasets import read_table
from tillhouse.llm.pigeonring import Ring, find_near_duplicate_edges
from tillhouse.llm.simhash import drop_near_duplicates, simhash_components
from tillhouse.operators.components import component_roots


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def within_hamming_distance(max_distance: int):
    return lambda left, right: (left ^ right).bit_count() <= max_distance


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    hashes = {
        row.doc_id: reference_simhash(row.text)
        for row in read_table(spark, sample_dir).collect()
    }
    roots = reference_component_ids(hashes, within_hamming_distance(4))
    expected = sorted(
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in hashes.items()
    )
    assert collect_sorted_rows(queries.near_copy_groups(spark, sample_dir)) == expected
    assert len(set(roots.values())) < len(set(hashes.values())) < len(hashes)


def test_assigns_fingerprints_and_components_to_edge_case_rows(spark):
    actual = collect_sorted_rows(
        simhash_components(make_documents_df(spark, edge_case_rows()))
    )
    assert [row[:2] for row in actual] == sort_rows(
        (doc_id, to_signed_int64(reference_simhash(text)))
        for doc_id, text in edge_case_rows()
    )
    components = {doc_id: component for doc_id, _, component in actual}
    assert [components[doc_id] for doc_id in (0, 1, 2, 3, 12, 50, None)] == [
        0,
        0,
        0,
        0,
        -7,
        50,
        None,
    ]


@pytest.mark.parametrize("length", range(1, 6))
def test_every_four_bit_difference_passes_a_blocking_key_and_its_chain_filter(length):
    ring = Ring(4)
    chains = ring.chain_masks().T.tolist()
    keys = [
        (start, mask) for start in range(5) for mask in ring.key_masks(start, length)
    ]
    for half_masks in combinations_with_replacement(ring.halves(0, 5), 4):
        diff_bits = sum(
            (half_mask & -half_mask) << i for i, half_mask in enumerate(half_masks)
        )
        viable = [
            all((diff_bits & mask).bit_count() <= n for n, mask in enumerate(chain))
            for chain in chains
        ]
        assert any(viable[start] and not diff_bits & mask for start, mask in keys)


@pytest.mark.parametrize(
    ("distance", "tile_size", "keyed_length"), [(4, 16, 1), (4, 1024, 3), (7, 50, 2)]
)
def test_dense_clusters_and_long_chains_match_brute_force_across_configs(
    spark, target, setting, distance, tile_size, keyed_length
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(distance)

    def flip_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_bits(chain[-1], rng.choice([distance] * 9 + [distance + 1])))
    hashes = dict(
        enumerate(
            {
                *chain,
                *(flip_bits(centre, rng.randint(1, distance + 3)) for _ in range(400)),
            }
        )
    )
    nodes_df = make_df(
        spark,
        [(node, to_signed_int64(bits)) for node, bits in hashes.items()],
        "node long, fingerprint long",
    )
    roots_df = component_roots(
        find_near_duplicate_edges(nodes_df, distance, target, tile_size, keyed_length)
    )
    assert collect_sorted_rows(roots_df) == [
        pair
        for pair in reference_component_ids(
            hashes, within_hamming_distance(distance)
        ).items()
        if len(set(pair)) > 1
    ]


def test_connected_cluster_skips_cross_tile_comparisons(spark, target, measured):
    hashes = [to_signed_int64(1 << i | 1 << j) for i, j in combinations(range(64), 2)]
    nodes_df = make_df(spark, enumerate(hashes), "node long, fingerprint long")
    with measured() as metrics:
        roots = collect_sorted_rows(
            component_roots(
                find_near_duplicate_edges(nodes_df, 4, target, tile_size=16)
            )
        )
    assert roots == [(node, 0) for node in range(1, len(hashes))]
    assert metrics.shuffled < 50 * len(hashes)


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_deduplication_keeps_one_unchanged_row_per_cluster(
    spark, setting, broadcast_bytes
):
    setting("spark.tillhouse.broadcastBytes", broadcast_bytes)
    original = generate_text(1, 3000)
    near_duplicates = [(n, replace_words(original, n % 2, n)) for n in range(10, 40)]
    other_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3)),
        (3, generate_text(3)),
        (3, generate_text(4)),
        (None, generate_text(5)),
        (41, generate_text(6)),
    ]
    docs_df = make_documents_df(spark, [*near_duplicates, *other_rows])
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        docs_df.distinct().filter("nvl(doc_id, 1) IN (1, 3, 10, 41)")
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
