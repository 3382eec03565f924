"""A file format for token ids with byte-plane or bit-plane compression.

Ids are split into fixed-size chunks. Each chunk is transposed so that the same byte (or bit) of every id forms
a plane, and each plane is compressed as a zstandard frame. High-order planes are mostly zeros and take almost no
space, so 32-bit ids suit any vocabulary size. File layout (all integers are little-endian):

    chunks        the planes of each chunk, least significant first
    chunk index   uint32 [chunks][planes], the size of each frame
    documents     int64 [documents][2], the id and token count of each document
    footer        token count, document count, ids per chunk, plane count, CRC-32 of the two tables, magic bytes
"""

from __future__ import annotations

import math
import struct
import zlib
from typing import BinaryIO

import numpy as np
import zstandard

from tillhouse.llm.batches import sizes_to_offsets

BYTE_PLANES, BIT_PLANES = 4, 32
ID_TYPE = np.dtype("<u4")

_MAGIC = b"TOKPLN01"
_FOOTER = struct.Struct("<QQIII8s")


def to_planes(ids: np.ndarray, n_planes: int) -> np.ndarray:
    """Transpose ids into byte planes or bit planes, with one row of bytes per plane."""
    columns = ids.astype(ID_TYPE).view(np.uint8).reshape(-1, BYTE_PLANES)
    if n_planes == BIT_PLANES:
        columns = np.packbits(np.unpackbits(columns, axis=1, bitorder="little"), axis=0)
    return np.ascontiguousarray(columns.T)


def from_planes(planes: list[np.ndarray], count: int) -> np.ndarray:
    """Reconstruct `count` ids from their planes. This is the inverse of `to_planes`."""
    columns = np.column_stack(planes)
    if len(planes) == BIT_PLANES:
        columns = np.packbits(
            np.unpackbits(columns, axis=0, count=count), axis=1, bitorder="little"
        )
    return np.ascontiguousarray(columns).view(ID_TYPE).ravel()


class PlaneWriter:
    """Appends documents to a stream, buffering less than one chunk of ids between calls."""

    def __init__(self, stream: BinaryIO, chunk_size: int, n_planes: int) -> None:
        if n_planes not in (BYTE_PLANES, BIT_PLANES) or chunk_size < 1:
            raise ValueError(
                "a chunk holds at least one id, in 4 byte planes or 32 bit planes"
            )
        self.n_ids = 0
        self._stream = stream
        self._chunk_ids = chunk_size
        self._planes = n_planes
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._frame_sizes: list[int] = []
        self._documents = bytearray()

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, given their concatenated token ids."""
        self.n_ids += len(ids)
        self._documents += np.column_stack([doc_ids, lengths]).astype("<i8").tobytes()
        self._pending = np.concatenate([self._pending, ids.astype(ID_TYPE)])
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the last chunk, then write the tables and footer."""
        if len(self._pending):
            self._write_chunk()
        tables = np.array(self._frame_sizes, "<u4").tobytes() + self._documents
        footer = (
            self.n_ids,
            len(self._documents) // 16,
            self._chunk_ids,
            self._planes,
            zlib.crc32(tables),
            _MAGIC,
        )
        self._stream.write(tables + _FOOTER.pack(*footer))

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._chunk_ids])
        for plane in to_planes(chunk, self._planes):
            self._frame_sizes.append(
                self._stream.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """Random-access reader for a token file. Raises `ValueError` or `zstandard.ZstdError` if the file is corrupt."""

    def __init__(self, file: BinaryIO) -> None:
        footer_start = file.seek(-_FOOTER.size, 2)
        self.n_ids, n_docs, self._chunk_ids, self._planes, checksum, magic = (
            _FOOTER.unpack(file.read())
        )
        n_frames = math.ceil(self.n_ids / max(self._chunk_ids, 1)) * self._planes
        if (
            magic != _MAGIC
            or (table_bytes := 4 * n_frames + 16 * n_docs) > footer_start
        ):
            raise ValueError("not a whole token file")
        file.seek(footer_start - table_bytes)
        if zlib.crc32(tables := file.read(table_bytes)) != checksum:
            raise ValueError("the token file's index is damaged")
        self.doc_ids, self.lengths = (
            np.frombuffer(tables, "<i8", offset=4 * n_frames).reshape(-1, 2).T.copy()
        )
        self._frame_offsets = sizes_to_offsets(np.frombuffer(tables, "<u4", n_frames))
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in [`start`, `stop`), clamped to the file's bounds. Only overlapping chunks are read."""
        start, stop = max(start, 0), min(stop, self.n_ids)
        if start >= stop:
            return np.empty(0, ID_TYPE)
        chunk_indices = range(
            start // self._chunk_ids, (stop - 1) // self._chunk_ids + 1
        )
        return np.concatenate([self._chunk(i) for i in chunk_indices])[
            start % self._chunk_ids :
        ][: stop - start]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        offsets = self._frame_offsets[chunk_index * self._planes :][: self._planes + 1]
        self._file.seek(int(offsets[0]))
        frames = (self._file.read(size) for size in np.diff(offsets).tolist())
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        return from_planes(
            planes, min(self._chunk_ids, self.n_ids - chunk_index * self._chunk_ids)
        )
