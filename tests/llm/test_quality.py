"""Test the quality classifier against a brute-force k-nearest-neighbours search and held-out labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.samples import make_df, sort_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.datasets import read_table
from tillhouse.llm.quality import (
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    score_quality,
    term_vectors,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed: int) -> str:
    return generate_text(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def labelled(spark):
    docs = make_documents_df(
        spark,
        [
            (n, generate_text(n) if n % 4 else make_low_quality_text(n))
            for n in range(100, 180)
        ],
    )
    return docs, make_df(
        spark, [(n, int(n % 4 > 0)) for n in range(100, 180)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled) -> QualityModel:
    return fit_quality_model(*labelled, dimensions=12, neighbours=25)


def test_predicts_held_out_labels(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).filter("held_out")
    positive_rates = (
        scored.join(read_table(spark, sample_dir, "labels"), "doc_id")
        .groupBy("quality")
        .avg("predicted")
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        positive_rates
    )
    assert false_positive_rate <= 0.1 and true_positive_rate >= 0.98


def test_scores_match_weighted_knn_reference(spark, model):
    def compute_knn_score(text: str | None) -> float:
        vector = model.embed(term_vectors(pa.array([text or ""])))[0]
        similarities = sorted(
            (
                (float(vector @ example), label)
                for example, label in zip(model.examples, model.labels)
            )
        )
        neighbours = [
            (cosine, label) for cosine, label in similarities[-25:] if cosine > 1e-9
        ]
        return (
            sum(cosine * label for cosine, label in neighbours)
            / sum(cosine for cosine, _ in neighbours)
            if neighbours
            else 61 / 82
        )

    rows = [
        *edge_case_rows(),
        (60, make_low_quality_text(1)),
        (61, f"{generate_text(7)} {make_low_quality_text(7)}"),
    ]
    scored = collect_sorted_rows(score_quality(make_documents_df(spark, rows), model))
    expected = sort_rows((doc_id, compute_knn_score(text)) for doc_id, text in rows)
    assert [
        (doc_id, pytest.approx(score, abs=1e-6)) for doc_id, score, _ in scored
    ] == expected
    assert all(predicted == (score >= 0.7) for _, score, predicted in scored)
    assert any(0.01 < score < 0.6 for _, score, _ in scored)


def test_scores_include_all_examples_tied_with_kth_neighbour(spark):
    docs = make_documents_df(spark, [(n, generate_text(0)) for n in range(4)])
    tied_model = fit_quality_model(
        docs,
        make_df(spark, [(0, 1), (1, 0), (2, 1), (3, 1)], LABELS_SCHEMA),
        neighbours=1,
    )
    assert (
        collect_sorted_rows(score_quality(docs, tied_model), "score") == [(0.75,)] * 4
    )


def test_training_sample_is_bounded_and_independent_of_partitioning_and_invalid_labels(
    spark, labelled
):
    docs, labels = labelled
    invalid_labels = make_df(
        spark,
        [(None, 1), (100, None), (101, 7), *((n, 1) for n in range(900, 990))],
        LABELS_SCHEMA,
    )
    baseline_model = fit_quality_model(docs, labels, max_examples=20)
    noisy_model = fit_quality_model(
        docs.union(docs).repartition(5),
        labels.union(invalid_labels).union(labels),
        max_examples=20,
    )
    assert len(baseline_model.labels) == 20 and np.array_equal(
        baseline_model.examples, noisy_model.examples
    )


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    docs = make_documents_df(
        spark,
        [(1, generate_text(1)), (1, generate_text(1)), (2, make_low_quality_text(2))],
    )
    assert collect_sorted_rows(filter_by_quality(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id = 1")
    )
    assert filter_by_quality(docs.limit(0), model).count() == 0


def test_model_without_labels_returns_neutral_scores_and_keeps_all_rows(spark):
    docs = make_documents_df(spark, [(1, generate_text(1)), (2, None)])
    empty_model = fit_quality_model(docs, make_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(score_quality(docs, empty_model)) == [
        (1, 0.5, 0),
        (2, 0.5, 0),
    ]
    assert filter_by_quality(docs, empty_model).count() == 2
