"""Tests for token counting, encoding and decoding, using SentencePiece on unsplit texts as the reference."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, edge_case_rows
from tests.llm.piece_models import TIED_SCORES, build_piece_model
from tests.samples import make_df, sort_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.batches import TokenizedTexts
from tillhouse.llm.datasets import load_piece_model, read_table
from tillhouse.llm.piece_codec import (
    PieceCodec,
    build_tokenizer,
    decode_pieces,
    encode_pieces,
)
from tillhouse.llm.piece_model import Algorithm, PieceModel, _fields
from tillhouse.llm.token_counts import TokenCounter, count_tokens
from tillhouse.llm.word_cache import WordCache


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_piece_model()


def load_reference_tokenizer(model: PieceModel) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.proto)


def random_texts(alphabet: str, count: int = 1500) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(count)]


def test_model_parsing_matches_sentencepiece(model):
    processor = load_reference_tokenizer(model)
    expected = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
    ]
    assert [piece[:2] for piece in model.pieces] == expected and model.byte_fallback
    assert (model.algorithm, model.as_unigram().algorithm) == (
        Algorithm.BPE,
        Algorithm.UNIGRAM,
    )
    with pytest.raises(ValueError, match="cut short"):
        PieceModel(model.proto[:-3])


@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("algorithm", [Algorithm.UNIGRAM, Algorithm.BPE])
@pytest.mark.parametrize(
    "more", [{}, {"b▁": -2, "b▁a": -1}], ids=["within words", "across words"]
)
def test_tie_breaking_and_unknown_characters_match_sentencepiece(
    algorithm, byte_fallback, squeeze, more
):
    tied_model = build_piece_model(
        TIED_SCORES | more, algorithm, byte_fallback, squeeze
    )
    texts = random_texts("aaabbbc  ▁é🎁")
    expected = load_reference_tokenizer(tied_model).encode(texts)
    encoded = PieceCodec(tied_model).encode(pa.array(texts))
    assert TokenCounter(tied_model).counts(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )
    expected_parity = [
        encoding.ids == ids
        for encoding, ids in zip(
            build_tokenizer(tied_model).encode_batch(texts), expected
        )
    ]
    assert (
        encoded.field("ids").to_pylist() == expected
        and encoded.field("parity").to_pylist() == expected_parity
    )
    # An ordered BPE merge list cannot represent tied scores between different pieces.
    assert all(expected_parity) == (algorithm == Algorithm.UNIGRAM)
    assert all(encoded.field("round_trip").to_pylist()) == byte_fallback


def test_applies_normalizer_character_map():
    normalizer_spec = dict(
        _fields(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        )
    )
    nfkc_model = build_piece_model(
        TIED_SCORES, byte_fallback=True, squeeze=True, character_map=normalizer_spec[2]
    )
    texts = random_texts("abａｂ \t\xa0ª")
    assert PieceCodec(nfkc_model).encode(pa.array(texts)).field(
        "ids"
    ).to_pylist() == load_reference_tokenizer(nfkc_model).encode(texts)


def test_encodes_repeated_spaces_and_mixed_scripts_without_sentencepiece_fallback(
    model,
):
    texts = [f"a{' ' * count}b{' ' * count}" for count in range(70)] + random_texts(
        "theinra   \n.0é字🎁"
    )
    expected = load_reference_tokenizer(model).encode(texts)
    assert [
        encoding.ids for encoding in build_tokenizer(model).encode_batch(texts)
    ] == expected
    assert TokenCounter(model).counts(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )


def test_parity_mismatch_is_flagged_and_uses_sentencepiece_ids():
    tied_model = build_piece_model(
        {"▁": -3, "a": -3, "b": -3, "ab": -1, "ba": -1}, Algorithm.BPE
    )
    texts = ["aba", "a bab b", "", "ba"]
    encoded = PieceCodec(tied_model).encode(pa.array(texts))
    assert encoded.field("parity").to_pylist() == [True, False, True, True]
    assert encoded.field("ids").to_pylist() == load_reference_tokenizer(
        tied_model
    ).encode(texts)


def test_encodes_counts_and_decodes_edge_case_rows(spark, model):
    docs_df = make_documents_df(spark, edge_case_rows())
    processor = load_reference_tokenizer(model)
    expected = sort_rows(
        (doc_id, processor.encode(text or "")) for doc_id, text in edge_case_rows()
    )
    encoded_df = encode_pieces(docs_df, model)
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, ids, len(ids), True, True) for doc_id, ids in expected
    ]
    assert collect_sorted_rows(count_tokens(docs_df, n=model)) == sort_rows(
        (doc_id, len(ids)) for doc_id, ids in expected
    )
    decoded = collect_sorted_rows(
        encoded_df.select("doc_id", decode_pieces(col("ids"), model))
    )
    assert decoded == sort_rows(
        (doc_id, processor.decode(ids) if ids else "") for doc_id, ids in expected
    )
    assert (
        encode_pieces(docs_df.limit(0), model).count()
        == count_tokens(docs_df.limit(0), n=model).count()
        == 0
    )


def test_decoding_skips_control_null_and_out_of_range_ids(spark, model):
    ids = [
        1,
        None,
        -5,
        *load_reference_tokenizer(model).encode("Flat white"),
        2,
        2**31 - 1,
    ]
    ids_df = make_df(spark, [(1, None), (2, []), (3, ids)], "n int, ids array<int>")
    assert collect_sorted_rows(
        ids_df.select("n", decode_pieces(col("ids"), model))
    ) == [(1, None), (2, ""), (3, "Flat white")]


def test_sample_corpus_ids_and_counts_match_reference_tokenizers(
    spark, data_root, model
):
    data_dir = f"{data_root}/sf0.001"
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_table(spark, data_dir), "doc_id", "text"
        )
    ]
    expected = load_reference_tokenizer(model).encode(texts)
    unigram_encodings = build_tokenizer(model.as_unigram()).encode_batch(texts)
    verified_df = queries.encoded_pieces(spark, data_dir).filter(
        "parity AND round_trip"
    )
    assert [row[1] for row in collect_sorted_rows(verified_df)] == expected
    counts = [
        row[1:] for row in collect_sorted_rows(queries.token_totals(spark, data_dir))
    ]
    assert counts == list(zip(map(len, expected), map(len, unigram_encodings)))


def test_cache_eviction_does_not_change_results():
    cache_misses = []

    def encode_code_points(words: list[str]) -> list[bytes]:
        cache_misses.extend(words)
        return [word.encode("utf-32-le") for word in words]

    tokenized = TokenizedTexts.between_spaces(pa.array(EDGE_CASE_TEXTS[1:]))
    expected = b"".join("".join(EDGE_CASE_TEXTS[1:]).encode().split()).decode()
    cache = WordCache(encode_code_points, max_bytes=2000)
    for _ in range(2):
        assert "".join(map(chr, cache.expand(tokenized)[0])) == expected
    assert len(tokenized.vocabulary) < len(cache_misses) < 2 * len(tokenized.vocabulary)
