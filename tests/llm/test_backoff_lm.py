"""Stupid-backoff scores, against the recursive definition."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import regex

from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
)
from tests.samples import sort_rows, collect_sorted_rows
from tillhouse.llm.backoff_lm import score_by_backoff


def reference_scores(rows: list[tuple], order: int) -> list[tuple]:
    def count_ngrams(words: tuple) -> Counter:
        counts = Counter(
            words[start : start + n]
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
        return counts + Counter({(): len(words)})

    tokenized_docs = [
        tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
        for _, text in rows
    ]
    corpus_counts = sum(map(count_ngrams, tokenized_docs), Counter())

    def score_ngram(ngram: tuple, doc_counts: Counter) -> float:
        if not ngram:
            return 1 / max(corpus_counts[()] - doc_counts[()], 1)
        count = corpus_counts[ngram] - doc_counts[ngram]
        return (
            count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
            if count
            else 0.4 * score_ngram(ngram[1:], doc_counts)
        )

    def score_document(words: tuple) -> float:
        doc_counts = count_ngrams(words)
        return sum(
            math.log10(score_ngram(words[max(end - order, 0) : end], doc_counts))
            for end in range(1, len(words) + 1)
        )

    return sort_rows(
        (doc_id, len(words), score_document(words))
        for (doc_id, _), words in zip(rows, tokenized_docs)
    )


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 20), (3, 6000), (5, 1 << 20)]
)
def test_scores_match_reference_for_any_block_size(spark, order, block_bytes):
    rows = [
        *edge_case_rows(),
        *((100 + n, replace_words(generate_text(n % 5), n, n)) for n in range(40)),
    ]
    actual = collect_sorted_rows(
        score_by_backoff(make_documents_df(spark, rows), order, block_bytes=block_bytes)
    )
    assert [
        (doc_id, n_words, pytest.approx(log_score))
        for doc_id, n_words, log_score, *_ in actual
    ] == reference_scores(rows, order)
    assert actual[2] == (0, 0, 0.0, [0] * order, None)


def test_banded_counting_matches_reference_with_skewed_ngrams(spark):
    rows = [
        *edge_case_rows(),
        *(
            (100 + n, f"{replace_words(generate_text(n % 5), n, n)} {'of the ' * 300}")
            for n in range(60)
        ),
    ]
    actual = collect_sorted_rows(
        score_by_backoff(
            make_documents_df(spark, rows), block_bytes=12_000, band_blocks=3
        )
    )
    assert [
        (doc_id, n_words, pytest.approx(log_score))
        for doc_id, n_words, log_score, *_ in actual
    ] == reference_scores(rows, 3)


def test_scores_exclude_ngram_counts_from_same_document(spark):
    rows = [(1, "flat white " * 50), (2, "the milk is warm"), (3, "the milk is cold")]
    (
        (_, repetitive_perplexity, repetitive_matches),
        (_, fluent_perplexity, fluent_matches),
        _,
    ) = collect_sorted_rows(
        score_by_backoff(make_documents_df(spark, rows)),
        "doc_id",
        "perplexity",
        "matched",
    )
    assert repetitive_perplexity > fluent_perplexity and (
        repetitive_matches,
        fluent_matches,
    ) == ([0, 0, 0], [3, 2, 1])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]])
def test_handles_empty_and_minimal_corpora(spark, rows):
    actual = collect_sorted_rows(
        score_by_backoff(make_documents_df(spark, rows)),
        "doc_id",
        "n_words",
        "log_score",
    )
    assert [(*row[:2], pytest.approx(row[2])) for row in actual] == reference_scores(
        rows, 3
    )
