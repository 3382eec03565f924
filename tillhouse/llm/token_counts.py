"""Count the tokens of a SentencePiece model without materializing them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. A single pass stores, per position, only
the state needed for the next step and the running token count, so no lattice or backtracking is required.
"""

from __future__ import annotations

import heapq
import math
import struct
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillhouse.llm.batches import map_texts, sizes_to_offsets
from tillhouse.llm.piece_model import (
    SPACE_MARKER,
    UNKNOWN_PENALTY,
    Algorithm,
    PieceModel,
)
from tillhouse.llm.word_cache import WordCache

_CACHE_BYTES = 100 << 20
_CACHED_PAIRS = 1 << 17


class TokenCounter:
    """Counts tokens using the same segmentation rules as the tokenizer.

    An out-of-vocabulary character scores below every piece. With byte fallback it counts as one token per UTF-8
    byte; otherwise a run of such characters is a single token.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._scores = {
            piece.replace(SPACE_MARKER, " "): score
            for piece, score in model.scores.items()
        }
        self._characters = {piece for piece in self._scores if len(piece) == 1}
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score, True))
        self._automaton.make_automaton()
        self._may_follow = lru_cache(_CACHED_PAIRS)(self._merges_to)
        count_fn = (
            self._viterbi_count
            if model.algorithm == Algorithm.UNIGRAM
            else self._merge_count
        )
        self._cache = WordCache(
            lambda words: (struct.pack("i", count_fn(word)) for word in words),
            _CACHE_BYTES,
        )

    def counts(self, texts: pa.StringArray) -> pa.Array:
        """Return the token count of each text."""
        per_word, offsets = self._cache.expand(
            self._model.words(self._model.normalize(texts))
        )
        return pa.array(np.diff(sizes_to_offsets(per_word)[offsets]))

    def _matches(self, word: str) -> Iterable[tuple[int, tuple[str, int, float, bool]]]:
        """Return matches as (end, (piece, length, score, is_known)), ordered by inclusive end, then longest first."""
        pieces = self._automaton.iter(word)
        if self._characters.issuperset(word):
            return pieces
        unknown = (
            (i, (ch, 1, self._unknown_score, False))
            for i, ch in enumerate(word)
            if ch not in self._scores
        )
        return heapq.merge(pieces, unknown, key=itemgetter(0))

    def _unknown_tokens(self, character: str, prev_unknown: bool) -> int:
        return (
            len(character.encode())
            if self._model.byte_fallback
            else int(not prev_unknown)
        )

    def _viterbi_count(self, word: str) -> int:
        """Count unigram tokens on the highest-scoring path. Ties go to the path with the longer last piece."""
        # Paths are indexed by their end position, so the extra entry, at -1, is the empty path.
        paths = [(-math.inf, 0, True)] * len(word) + [(0.0, 0, True)]
        for end, (piece, length, score, is_known) in self._matches(word):
            total, count, prev_known = paths[end - length]
            if total + score > paths[end][0]:
                paths[end] = (
                    total + score,
                    count + (is_known or self._unknown_tokens(piece, not prev_known)),
                    is_known,
                )
        return paths[len(word) - 1][1]

    def _merge_count(self, word: str) -> int:
        """Count BPE tokens on the unique path whose adjacent pieces are all compatible.

        BPE scores rank merges and are not additive, so paths cannot be compared by total score.
        """
        paths = [None] * len(word) + [("", 0, True)]
        for end, (piece, length, _, is_known) in self._matches(word):
            if paths[end] is None:
                prev_piece, count, prev_known = paths[end - length]
                if self._may_follow(prev_piece, piece):
                    paths[end] = (
                        piece,
                        count
                        + (is_known or self._unknown_tokens(piece, not prev_known)),
                        is_known,
                    )
        return paths[len(word) - 1][1]

    def _merges_to(self, left: str, right: str) -> bool:
        """Check whether BPE on `left + right` yields exactly these pieces, merging by highest score, then leftmost."""
        parts, scores = list(left + right), self._scores
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


@lru_cache(maxsize=2)
def _get_counter(proto: bytes) -> TokenCounter:
    return TokenCounter(PieceModel(proto))


def token_count(model: PieceModel, text: Column | str = "text") -> Column:
    """Return the number of tokens `model` produces for a text, or 0 if the text is null or empty."""
    proto = model.proto
    return map_texts(lambda texts: _get_counter(proto).counts(texts), text, "long")


def count_tokens(docs: DataFrame, **models: PieceModel) -> DataFrame:
    """Return `doc_id` and one token count column per `name=model` for every input row, including duplicates."""
    return docs.select(
        "doc_id", *(token_count(model).alias(name) for name, model in models.items())
    )
