"""Utilities for processing text in size-bounded Arrow batches and encoding words as integer arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from xxhash import xxh3_64_intdigest

from tillhouse.llm.executors import ship_library

SLICE_BYTES = 4 << 20

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_BLANK_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def sanitize_text(text_col: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    column = col(text_col) if isinstance(text_col, str) else text_col
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose sizes total at most `max_size`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_bytes` each. An oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    func: Callable[[pa.StringArray], pa.Array], text_col: Column | str, return_type: str
) -> Column:
    """Apply `func` to whole texts in an Arrow UDF, a few megabytes at a time. Only `text_col` is sent to Python."""
    ship_library(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                func(texts[row_slice].cast(pa.string()))
                for row_slice in slice_texts(texts)
            ]
        )
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(apply_in_slices, return_type)(sanitize_text(text_col))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Split `values` into lists at `offsets`, or wrap them in a single list if no offsets are given."""
    return pa.ListArray.from_arrays(
        pa.array([0, len(values)] if offsets is None else offsets, pa.int32()), values
    )


def to_raw_bytes(
    texts: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `texts`, and each text's offset into it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. The inverse of `to_raw_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of each n-gram of `length` consecutive hashes, indexed by start position."""
    n_ngrams = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for offset in range(1, length):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
        ngram_hashes += hashes[offset : offset + n_ngrams]
    return ngram_hashes


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, offsets: np.ndarray) -> TokenizedTexts:
        """Dictionary-encode a flat array of words, with `offsets` marking the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.StringArray) -> TokenizedTexts:
        """Tokenize on ASCII whitespace without normalization."""
        word_lists = pc.ascii_split_whitespace(texts)
        data, byte_offsets = to_raw_bytes(word_lists.flatten())
        non_empty = np.diff(byte_offsets) > 0
        words = from_raw_bytes(data, byte_offsets[np.append(non_empty, True)])
        return cls.of(words, sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()])

    @classmethod
    def normalized(cls, texts: pa.StringArray) -> TokenizedTexts:
        """Tokenize into lowercased runs of letters, marks and digits."""
        data, offsets = to_raw_bytes(
            pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
        )
        return cls.between_spaces(
            from_raw_bytes(data.tobytes().translate(_BLANK_ASCII_SEPARATORS), offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of the word at each position."""
        return hash_strings(self.vocabulary)[self.codes]


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
