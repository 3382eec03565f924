"""Build minimal SentencePiece model protobufs for tests."""

from __future__ import annotations

import struct

from tillhouse.llm.piece_model import Algorithm, PieceType, PieceModel


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return _encode_varint(8 * field_number + 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return _encode_varint(8 * field_number) + _encode_varint(value)


def build_piece_model(
    scores: dict[str, float],
    algorithm: Algorithm = Algorithm.UNIGRAM,
    byte_fallback: bool = False,
    squeeze: bool = False,
    character_map: bytes = b"",
) -> PieceModel:
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, float(score), PieceType.NORMAL) for text, score in scores.items()]
    entries = (
        _encode_field(1, text.encode())
        + _encode_field(2, score)
        + _encode_field(3, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = _encode_field(3, algorithm) + _encode_field(35, byte_fallback)
    normalizer_spec = _encode_field(2, character_map) + _encode_field(4, squeeze)
    return PieceModel(
        b"".join(_encode_field(1, entry) for entry in entries)
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normalizer_spec)
    )


# Scores chosen so that many segmentations of a word tie exactly.
TIED_SCORES = {piece: -len(piece) for piece in "▁ a b ab ba aa aba ▁a".split()} | {
    "c": -3,
    "bab": -4,
    "cc": -6,
}
