"""Tests for SpotSigs signatures and matching, using Python sets of word tuples as the reference."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
import regex
from pyspark.sql.functions import col, size

from tests.llm.brute_force import reference_component_ids
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
)
from tests.samples import make_df, collect_sorted_rows
from tillhouse.llm.spotsigs import (
    SpotRules,
    digest,
    is_similar,
    jaccard,
    similarity_classes,
    spot_signatures,
)


def reference_signatures(
    text: str | None, rules: SpotRules = SpotRules()
) -> set[tuple[str, ...]]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures = set()
    for is_anchor, group in groupby(
        range(len(words)), lambda i: words[i] in rules.anchors
    ):
        positions = list(group)
        if is_anchor or len(positions) > rules.max_gap or len(positions) == len(words):
            for i in positions:
                following = [
                    word
                    for word in words[i + 1 : i + 200]
                    if not (is_anchor and word in rules.anchors)
                ]
                signatures.add(
                    (
                        words[i],
                        *following[rules.distance - 1 :: rules.distance][
                            : rules.chain_length
                        ],
                    )
                )
    return signatures


def reference_jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left | right else 1.0


@pytest.mark.parametrize(
    "rules",
    [SpotRules(), SpotRules(frozenset(["the", "a"]), 2, distance=2, max_gap=30)],
)
def test_similarity_matches_reference_signature_sets(spark, rules):
    texts = [text for _, text in edge_case_rows()]
    pairs = [
        *zip(texts, texts[1:]),
        *zip(texts, texts),
        *((generate_text(n), replace_words(generate_text(n), n)) for n in range(12)),
    ]
    signatures_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    ).select("n", *(spot_signatures(col(name), rules).alias(name) for name in "ab"))
    a, b = col("a"), col("b")
    actual = collect_sorted_rows(
        signatures_df.select(
            "n", size(a), jaccard(a, b), is_similar(a, b), digest(a) == digest(b)
        )
    )
    for (_, *metrics), pair in zip(actual, pairs, strict=True):
        left, right = (reference_signatures(text, rules) for text in pair)
        assert metrics == [
            len(left),
            reference_jaccard(left, right),
            reference_jaccard(left, right) >= 0.8,
            left == right,
        ]


def test_navigation_boilerplate_does_not_change_fingerprint(spark, capsys):
    article = f"The {generate_text(1)} four more content words"
    pages_df = make_df(
        spark,
        [(article,), (f"Home | News | Login\n{article}\nImprint | Contact",)],
        "text string",
    )
    fingerprints_df = pages_df.repartition(2).select(
        digest(spot_signatures(col("text")))
    )
    assert fingerprints_df.distinct().count() == 1
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(("threshold", "tile_size"), [(0.8, 3), (0.5, 1024)])
def test_similarity_classes_match_brute_force(spark, threshold, tile_size):
    revisions = [generate_text(20)]
    for step in range(25):
        revisions.append(replace_words(revisions[-1], 1 + step % 5, step))
    near_duplicates = [replace_words(generate_text(21), n % 7, n) for n in range(60)]
    truncated = [
        " ".join(generate_text(22).split()[:length]) for length in range(20, 120, 9)
    ]
    with_boilerplate = [
        f"{generate_text(23, 60)} {generate_text(n, 40)}" for n in range(30, 50)
    ]
    texts = dict(
        enumerate(
            [
                None,
                "",
                "?",
                "one",
                *reversed(revisions),
                *near_duplicates,
                *truncated,
                *with_boilerplate,
            ]
        )
    )
    signature_sets = {
        doc_id: reference_signatures(text) for doc_id, text in texts.items()
    }
    expected = reference_component_ids(
        signature_sets, lambda left, right: reference_jaccard(left, right) >= threshold
    )
    docs_df = make_documents_df(
        spark, [*texts.items(), (0, None), (None, "one"), (None, "alone")]
    )
    classes_df = similarity_classes(docs_df, threshold, tile_size=tile_size)
    assert collect_sorted_rows(classes_df) == [
        (None, None),
        (None, 3),
        (0, 0),
        *expected.items(),
    ]


def test_finds_cross_tile_edges_missed_by_leader_comparison(spark):
    rng = random.Random(1)
    rules = SpotRules(frozenset(), chain_length=0)
    words = [f"w{i}" for i in range(14)]
    word_sets = {
        doc_id: set(rng.sample(words, rng.randint(5, 9))) for doc_id in range(200)
    }
    expected = reference_component_ids(
        word_sets, lambda left, right: reference_jaccard(left, right) >= 0.8
    )
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(word_set)) for doc_id, word_set in word_sets.items()]
    )
    assert collect_sorted_rows(
        similarity_classes(docs_df, rules=rules, tile_size=7)
    ) == list(expected.items())
    assert 50 < len(set(expected.values())) < 180


def test_shared_template_alone_does_not_generate_candidate_pairs(spark, measured):
    template = " ".join(f"w{i}" for i in range(6))
    num_docs = 1000
    docs_df = make_documents_df(
        spark, [(doc_id, f"{template} own{doc_id}") for doc_id in range(num_docs)]
    )
    with measured() as metrics:
        actual = collect_sorted_rows(
            similarity_classes(docs_df, rules=SpotRules(frozenset(), chain_length=0))
        )
    assert actual == [(doc_id, doc_id) for doc_id in range(num_docs)]
    assert metrics.shuffled < 50 * num_docs


def test_empty_input_returns_no_classes(spark):
    assert similarity_classes(make_documents_df(spark, [])).count() == 0
