"""Test benchmark leak detection against a reference edit distance, using synthetic items and perturbed copies."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
)
from tests.samples import make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.cgk import substring_edit_distance
from tillhouse.llm.datasets import read_table
from tillhouse.llm.decontamination import (
    BenchmarkIndex,
    LeakRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        previous_row, row = row, [row[0] + 1]
        for column, word in enumerate(text):
            row.append(
                min(
                    previous_row[column] + (word != pattern_word),
                    previous_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def split_words(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["changed"], [words[index], "added"]]
        )
    return " ".join(words)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 4), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    "lengths",
    [range(4, 14), range(14, 60), range(65, 200, 9)],
    ids=["short", "usual", "long"],
)
def test_meets_recall_target_at_edit_threshold_without_false_positives(lengths):
    rng = random.Random(0)
    items = [generate_text(length, length) for length in lengths]
    index = BenchmarkIndex(list(range(len(items))), pa.array(items), LeakRules())
    cases = [
        (rng.randrange(len(items)), rng.choice([0, 0, 0, 1, 3])) for _ in range(300)
    ]
    texts = [
        f"{generate_text(1000 + n, n % 30)} {apply_random_edits(items[item_id], lengths[item_id] // 5 + extra_edits, rng)} {generate_text(2000 + n, n % 7)}"
        for n, (item_id, extra_edits) in enumerate(cases)
    ]
    expected_count = detected_count = 0
    for (item_id, _), text, leaks in zip(
        cases, texts, index.leaks(pa.array(texts)).to_pylist()
    ):
        edits = reference_edit_distance(split_words(items[item_id]), split_words(text))
        expected = (
            [{"edits": edits, "item_id": item_id}]
            if edits <= lengths[item_id] // 5
            else []
        )
        assert leaks in (expected, [])
        expected_count = expected_count + len(expected)
        detected_count = detected_count + len(leaks)
    assert 150 < expected_count < 300 and detected_count >= 0.97 * expected_count


def test_matches_do_not_span_document_boundaries():
    item = generate_text(1, 30)
    halves = [" ".join(item.split()[:15]), "", " ".join(item.split()[15:])]
    assert BenchmarkIndex([1], pa.array([item]), LeakRules()).leaks(
        pa.array(halves)
    ).to_pylist() == [[], [], []]


def test_repeated_item_words_cause_no_false_negatives_or_positives():
    item = f"{generate_text(1, 20)} the the the the {generate_text(2, 20)}"
    index = BenchmarkIndex([1], pa.array([item]), LeakRules())
    repeated_words = "the " * 50_000
    leaks = index.leaks(
        pa.array([repeated_words, f"{repeated_words}{item} {repeated_words}"])
    )
    assert leaks.to_pylist() == [[], [{"edits": 0, "item_id": 1}]]


def test_sample_corpus_leaks_match_substring_search(spark, sample_dir):
    items = [
        " ".join(split_words(row.text))
        for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(split_words(row.text))
        for row in read_table(spark, sample_dir).collect()
    }
    expected = sorted(
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "n_items"
        )
        == expected
    )
    assert any(count for _, count in expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    first_item = generate_text(70, 40)
    second_item = generate_text(71, 20)
    items = [
        (9, first_item),
        (8, first_item),
        (8, first_item),
        (None, second_item),
        (1, None),
        (2, ""),
        (3, "one"),
    ]
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    contaminated_rows = [
        (100, f"{generate_text(8, 50_000)}\n{first_item.upper().replace(' ', ' — ')}"),
        (101, f"{replace_words(first_item, 2)} {generate_text(9)} {second_item}"),
    ]
    docs = make_documents_df(spark, [*edge_case_rows(), *contaminated_rows])
    flagged = flag_contaminated(docs, benchmark)
    assert collect_sorted_rows(flagged.filter("contaminated")) == [
        (100, True, 2, 8, 0),
        (101, True, 3, None, 0),
    ]
    assert flagged.filter(
        "NOT contaminated AND n_items = 0 AND edits IS NULL"
    ).count() == len(edge_case_rows())
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(make_documents_df(spark, edge_case_rows()))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert flag_contaminated(docs.limit(0), benchmark).count() == 0


def test_benchmark_over_broadcast_limit_is_searched_in_chunks(spark):
    benchmark = make_df(
        spark, [(n, generate_text(n, 20)) for n in range(12)], BENCHMARK_SCHEMA
    )
    docs = make_documents_df(
        spark, [(1, " ".join(generate_text(n, 20) for n in range(0, 12, 2)))]
    )
    (leaks,) = find_leaks(docs, benchmark, index_bytes=600).select("leaks").first()
    assert list(map(tuple, leaks)) == [(0, n) for n in range(0, 12, 2)]


def test_items_with_duplicate_ids_are_indexed_in_small_chunks_and_reported_once(
    spark, monkeypatch
):
    chunk_sizes = []
    original_init = BenchmarkIndex.__init__

    def record_chunk_size(self, item_ids, *args):
        chunk_sizes.append(len(item_ids))
        original_init(self, item_ids, *args)

    monkeypatch.setattr(BenchmarkIndex, "__init__", record_chunk_size)
    texts = [generate_text(seed, 30) for seed in range(200, 224)]
    items = [
        *((7, text) for text in texts[:18]),
        *((None, text) for text in texts[18:]),
        *[(7, texts[0])] * 50,
    ]
    docs = make_documents_df(
        spark,
        [
            (1, " ".join([replace_words(texts[0], 1), *texts[1:]])),
            (2, generate_text(1)),
        ],
    )
    result = find_leaks(docs, make_df(spark, items, BENCHMARK_SCHEMA), index_bytes=1200)
    assert dict(result.select("row.doc_id", "leaks").collect()) == {
        1: [(0, None), (0, 7)],
        2: [],
    }
    assert sum(chunk_sizes) == len(texts) and max(chunk_sizes) < 18


def test_chunked_search_holds_one_broadcast_at_a_time_and_matches_single_pass(
    spark, monkeypatch, nothing_is_small
):
    benchmark = make_df(
        spark, [(n, generate_text(300 + n, 20)) for n in range(8)], BENCHMARK_SCHEMA
    )
    contaminated_rows = [
        (doc_id, f"{generate_text(301, 20)} {generate_text(306, 20)}")
        for doc_id in (None, 50, *range(100, 140))
    ]
    docs = make_documents_df(spark, [*edge_case_rows(), *contaminated_rows])
    single_pass_rows = Counter(map(repr, find_leaks(docs, benchmark).collect()))

    events = []
    original_init = BenchmarkIndex.__init__
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        BenchmarkIndex,
        "__init__",
        lambda *args: events.append("built") or original_init(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: events.append("released") or original_destroy(broadcast),
    )
    actual = find_leaks(docs, benchmark, index_bytes=600).collect()
    assert Counter(map(repr, actual)) == single_pass_rows and sum(
        len(leaks) for _, leaks in actual
    ) == 2 * len(contaminated_rows)
    assert len(events) > 2 and events == ["built", "released"] * (len(events) // 2)
