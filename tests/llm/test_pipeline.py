"""Test the pipeline end to end on a corpus with one injected case per stage. The embedded password is fake."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
)
from tests.samples import make_df, collect_sorted_rows
from tillhouse.llm.datasets import TABLE_SCHEMAS, load_piece_model
from tillhouse.llm.piece_codec import decode_pieces
from tillhouse.llm.stages import run_stages
from tillhouse.queries.datasets import table_path

BENCHMARK_ITEM = generate_text(900, 30)
LOW_QUALITY_DOCS = {
    n: generate_text(n).upper().replace(" ", "!! ") for n in range(100, 130)
}
CLEAN_DOCS = {n: generate_text(n) for n in range(60)} | {60: generate_text(60, 3000)}
INJECTED_DOCS = {
    70: CLEAN_DOCS[1],
    71: replace_words(CLEAN_DOCS[60], 1),
    72: f"{generate_text(72)} {replace_words(BENCHMARK_ITEM, 2)} {generate_text(73)}",
    73: f"{generate_text(74)} password = made-up-1 {generate_text(75)}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": [
            (n, text, "en", "web", len(text))
            for n, text in (CLEAN_DOCS | INJECTED_DOCS | LOW_QUALITY_DOCS).items()
        ],
        "labels": [(n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | LOW_QUALITY_DOCS],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        make_df(spark, rows, TABLE_SCHEMAS[name]).write.parquet(
            table_path(corpus_dir, name)
        )
    return corpus_dir


def test_each_stage_removes_only_its_injected_case(spark, data_dir, target):
    encoded = run_stages(spark, data_dir, corpus_pipeline.STAGES, target)
    stage_outputs = [
        spark.read.parquet(f"{target}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    remaining_injected_ids = [
        [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")][len(CLEAN_DOCS) :]
        for docs in stage_outputs
    ]
    assert remaining_injected_ids == [[70, 71, 72, 73], [72, 73], [73], [73]]
    assert all(
        docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for docs in stage_outputs
    )
    assert stage_outputs[-1].filter("n_chars != length(text)").count() == 0
    decoded_texts = dict(
        collect_sorted_rows(
            encoded.select("doc_id", decode_pieces(col("ids"), load_piece_model()))
        )
    )
    assert decoded_texts == CLEAN_DOCS | {
        73: f"{generate_text(74)} [REDACTED] {generate_text(75)}"
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    docs = make_documents_df(spark, edge_case_rows()).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result = stage(spark, docs, data_dir)
    assert {13, 14, 50, None} <= {row.doc_id for row in result.collect()}
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), data_dir).collect() == []
