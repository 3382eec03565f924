"""SentencePiece model parsing, text normalization and pre-tokenization."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from enum import IntEnum
from functools import cached_property
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from tillhouse.llm.batches import TokenizedTexts, from_raw_bytes, to_raw_bytes

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_VARINT, _LENGTH_DELIMITED = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}

Algorithm = IntEnum("Algorithm", "UNIGRAM BPE WORD CHAR")
PieceType = IntEnum("Kind", "NORMAL UNKNOWN CONTROL USER_DEFINED UNUSED BYTE")


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


def _read_exact(stream: BytesIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise ValueError("the model file is cut short")
    return data


def _read_varint(stream: BytesIO) -> int:
    byte = _read_exact(stream, 1)[0]
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field_number, _read_varint(stream)
        elif wire_type == _LENGTH_DELIMITED or wire_type in _FIXED_WIDTHS:
            yield field_number, _read_exact(
                stream, _FIXED_WIDTHS.get(wire_type) or _read_varint(stream)
            )
        else:
            raise ValueError("the model file is not a protobuf message")


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    return Piece(
        fields[_TEXT].decode(),
        *struct.unpack("<f", fields.get(_SCORE, bytes(4))),
        PieceType(fields.get(_KIND, 1)),
    )


class PieceModel:
    """A unigram or BPE model parsed from protobuf bytes. Raises `ValueError` if it cannot be reconstructed exactly."""

    def __init__(self, proto: bytes) -> None:
        fields = list(_fields(proto))
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        self.proto = proto
        self.pieces = [
            _parse_piece(value)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        self.algorithm = Algorithm(trainer.get(_ALGORITHM, Algorithm.UNIGRAM))
        self.byte_fallback = bool(trainer.get(_BYTE_FALLBACK, False))
        self.unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
        self.character_map = normalizer.get(_CHARACTER_MAP, b"")
        self.dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, True))
        self.squeezes_spaces = bool(normalizer.get(_SQUEEZE_SPACES, True))
        piece_types = [piece.kind for piece in self.pieces]
        if (
            self.algorithm > Algorithm.BPE
            or PieceType.UNKNOWN not in piece_types
            or PieceType.USER_DEFINED in piece_types
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined pieces are supported"
            )
        if trainer.get(_MARKER_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark a space at the start of a piece are supported"
            )
        self.unknown_id = piece_types.index(PieceType.UNKNOWN)

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load a model from a file on the driver; executors receive its bytes with their tasks."""
        return cls(Path(path).read_bytes())

    def _with(self, spec_field: int, overrides: bytes) -> PieceModel:
        """Return a copy with `overrides` appended to a spec; in protobuf, later field values override earlier ones."""
        return PieceModel(
            self.proto
            + bytes([8 * spec_field + _LENGTH_DELIMITED, len(overrides)])
            + overrides
        )

    def as_unigram(self) -> PieceModel:
        """Return a unigram model with the same pieces and scores, which picks the highest-scoring segmentation."""
        return self._with(_TRAINER, bytes([8 * _ALGORITHM, Algorithm.UNIGRAM]))

    def without_normalizer(self) -> PieceModel:
        """Return a copy with normalization disabled, for text that is already normalized."""
        empty_map = [8 * _CHARACTER_MAP + _LENGTH_DELIMITED, 0]
        return self._with(
            _NORMALIZER,
            bytes([*empty_map, 8 * _DUMMY_PREFIX, False, 8 * _SQUEEZE_SPACES, False]),
        )

    @cached_property
    def scores(self) -> dict[str, float]:
        """Scores of the normal pieces (those that can match input text), keyed by piece text."""
        return {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }

    @cached_property
    def rewrites(self) -> list[normalizers.Normalizer]:
        """Normalization steps applied before the dummy prefix space is added."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        return steps

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """Lookup table, indexed by [previous byte, next byte], of character boundaries that no token can span.

        Without byte fallback, consecutive unknown characters are merged, so the next character must also be a piece.
        """
        pieces = [text.replace(SPACE_MARKER, " ").encode() for text in self.scores]
        single_byte_pieces = [piece[0] for piece in pieces if len(piece) == 1]
        table = np.zeros((256, 256), bool)
        table[
            :,
            np.arange(256) & 0xC0 != 0x80 if self.byte_fallback else single_byte_pieces,
        ] = True
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            table[pair] = False
        return table

    def normalize(self, texts: pa.StringArray) -> pa.StringArray:
        """Normalize texts to the form that decoding returns. Literal space markers are replaced with spaces."""
        for step in self.rewrites:
            texts = pa.array(map(step.normalize_str, texts.to_pylist()), pa.string())
        return pc.replace_substring(texts, SPACE_MARKER, " ")

    def words(self, normalized: pa.StringArray) -> TokenizedTexts:
        """Split normalized texts at boundaries common to all tokenizations, mostly into words and punctuation."""
        if self.dummy_prefix:
            normalized = pc.if_else(
                pc.equal(normalized, ""),
                "",
                pc.binary_replace_slice(normalized, 0, 0, " "),
            )
        data, offsets = to_raw_bytes(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return TokenizedTexts.of(
            from_raw_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
        )
