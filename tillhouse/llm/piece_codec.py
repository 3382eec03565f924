"""SentencePiece encoding and decoding built on the tokenizers library.

The model is reconstructed from tokenizers components: normalizer, metaspace pre-tokenizer, unigram scores or merges
derived from BPE scores, and byte fallback. Every word is also encoded with SentencePiece as a reference, so each
document carries a parity flag indicating whether the two implementations agree.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from tillhouse.llm.batches import to_list_array, map_texts, slice_by_size
from tillhouse.llm.executors import ship_library
from tillhouse.llm.piece_model import SPACE_MARKER, Algorithm, PieceType, PieceModel
from tillhouse.llm.word_cache import WordCache, configure_tokenizer_threads

_ENCODED_TYPE = "struct<ids: array<int>, parity: boolean, round_trip: boolean>"
_MISMATCH_ID = -1
_CACHE_BYTES = 64 << 20
_ID_BATCH_SIZE = 100_000
_WORD_BATCH_SIZE = 5_000


def _build_bpe_merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Return all pairs of pieces whose concatenation is also a piece, ordered by descending score.

    SentencePiece breaks ties by taking the leftmost merge, which in a run of spaces extends the longest piece.
    Trained models have no other ties; a merge order could not express them, so they would surface as parity failures.
    """
    splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    return sorted(merges, key=lambda merge: (-scores["".join(merge)], -len(merge[0])))


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Convert `model` to a `tokenizers.Tokenizer` for full texts.

    Control pieces such as `<s>` are prefixed with a space. The metaspace step replaces all spaces in the input, so
    a literal `<s>` is tokenized as ordinary text, matching SentencePiece.
    """
    tokens = [
        (
            piece.text
            if piece.kind in (PieceType.NORMAL, PieceType.BYTE)
            else f" {piece.text}"
        )
        for piece in model.pieces
    ]
    unk_token = tokens[model.unknown_id]
    if model.algorithm == Algorithm.UNIGRAM:
        min_score = min(model.scores.values())
        scored_tokens = [
            (token, model.scores.get(token, min_score)) for token in tokens
        ]
        subword_model = models.Unigram(
            scored_tokens, model.unknown_id, model.byte_fallback
        )
    else:
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        merges = _build_bpe_merges(model.scores)
        subword_model = models.BPE(
            vocab,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    tokenizer = Tokenizer(subword_model)
    tokenizer.normalizer = normalizers.Sequence(
        model.rewrites + [normalizers.Prepend(" ")] * model.dummy_prefix
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        SPACE_MARKER, prepend_scheme="never", split=False
    )
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.ByteFallback(),
            decoders.Fuse(),
            *[decoders.Replace(unk_token, model.unknown_surface)]
            * (not model.byte_fallback),
            *[decoders.Replace(Regex(rf"\A{SPACE_MARKER}"), "")] * model.dummy_prefix,
            decoders.Metaspace(SPACE_MARKER, prepend_scheme="never"),
        ]
    )
    return tokenizer


class PieceCodec:
    """Encodes and decodes batches of texts."""

    def __init__(self, model: PieceModel) -> None:
        configure_tokenizer_threads()
        self._model = model
        self._tokenizer = build_tokenizer(model)
        self._tokenizer.normalizer = None
        self._original = SentencePieceProcessor(
            model_proto=model.without_normalizer().proto
        )
        self._cache = WordCache(self._encode_words, _CACHE_BYTES)
        decodable_types = (
            (PieceType.NORMAL, PieceType.BYTE)
            if model.byte_fallback
            else (PieceType.NORMAL, PieceType.UNKNOWN)
        )
        self._spoken = np.array(
            [False, *(piece.kind in decodable_types for piece in model.pieces), False]
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Yield each word's packed token ids. On a mismatch, yield SentencePiece's ids followed by `_MISMATCH_ID`."""
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            batch_ids = (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )
            for ids, expected in zip(
                batch_ids, self._original.encode(batch, num_threads=1)
            ):
                yield array(
                    "i", ids if ids == expected else [*expected, _MISMATCH_ID]
                ).tobytes()

    def encode(self, texts: pa.StringArray) -> pa.StructArray:
        """Encode each text into a struct of `ids`, `parity` and `round_trip`."""
        normalized = self._model.normalize(texts)
        values, offsets = self._cache.expand(self._model.words(normalized))
        mismatch_indices = np.flatnonzero(values == _MISMATCH_ID)
        mismatches_before = np.searchsorted(mismatch_indices, offsets)
        ids = to_list_array(
            np.delete(values, mismatch_indices), offsets - mismatches_before
        )
        checks = [
            pa.array(np.diff(mismatches_before) == 0),
            pc.equal(self.decode(ids), normalized),
        ]
        return pa.StructArray.from_arrays(
            [ids, *checks], ["ids", "parity", "round_trip"]
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, skipping control and out-of-vocabulary ids."""
        texts = []
        for batch_slice in slice_by_size(
            np.diff(ids.offsets.to_numpy()), _ID_BATCH_SIZE
        ):
            sequences = ids[batch_slice].to_numpy(zero_copy_only=False)
            decodable_ids = [
                seq[self._spoken.take(seq + 1, mode="clip")].tolist()
                for seq in sequences
            ]
            texts += self._tokenizer.decode_batch(
                decodable_ids, skip_special_tokens=False
            )
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _get_codec(proto: bytes) -> PieceCodec:
    return PieceCodec(PieceModel(proto))


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `ids`, `n_tokens`, `parity` and `round_trip` for every row, including duplicates.

    `parity` is true if both tokenizers agree on every word; on a mismatch, SentencePiece's ids are used.
    `round_trip` is true if decoding the ids reproduces the normalized text. Null or empty text produces no ids.
    """
    proto = model.proto
    encoded = docs.select(
        "doc_id",
        map_texts(
            lambda texts: _get_codec(proto).encode(texts), "text", _ENCODED_TYPE
        ).alias("e"),
    )
    return encoded.selectExpr(
        "doc_id", "e.ids", "bigint(size(e.ids)) AS n_tokens", "e.parity", "e.round_trip"
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode token id arrays to text, skipping null, control and out-of-vocabulary ids. A null array returns null."""
    ship_library(SparkSession.active())
    proto = model.proto

    def decode(sequences: pa.Array) -> pa.Array:
        return _get_codec(proto).decode(sequences)

    non_null_ids = coalesce(array_compact(ids.cast("array<int>")), F.array())
    return when(ids.isNotNull(), arrow_udf(decode, "string")(non_null_ids))
