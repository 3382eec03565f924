"""Write a corpus as a single sharded sequence of token ids, and read it back.

The texts are range-partitioned by `doc_id` in one shuffle. Each task then tokenizes one range and streams it to a
file (see `plane_format`). A manifest, written last, lists the shards and their start offsets.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, batched, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    slice_by_size,
    slice_texts,
    sanitize_text,
)
from tillhouse.llm.executors import (
    create_file,
    create_empty_folder,
    open_file,
    ship_library,
)
from tillhouse.llm.id_ranges import IdRanges
from tillhouse.llm.plane_format import BYTE_PLANES, ID_TYPE, PlaneReader, PlaneWriter
from tillhouse.llm.word_cache import WordCache, configure_tokenizer_threads
from tillhouse.storage import Folder

_MANIFEST = "manifest.json"
_WORD_BATCH_SIZE = 200
_ID_BATCH_SIZE = 1 << 21
_WHITESPACE_PROBE = " It's  a\tNew York test ,\n\n1 000\x0b.\x0c\r\nof the é 字 字 "


class Shard(NamedTuple):
    """A shard's file name and the range of the global token sequence that it holds."""

    name: str
    start: int
    n_ids: int


class TextEncoder:
    """Encodes batches with a Hugging Face tokenizer, word by word if the tokenizer is whitespace-insensitive."""

    def __init__(self, definition: str) -> None:
        configure_tokenizer_threads()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _WHITESPACE_PROBE + " ".join(token.content for token in added_tokens)
        probe_ids, *ids_per_word = self._encode_texts([probe, *probe.split()])
        self._by_words = probe_ids == list(chain(*ids_per_word))

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for batch in batched(words, _WORD_BATCH_SIZE):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, np.int32).tobytes()
            byte_offsets = 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            yield from (
                id_bytes[start:stop] for start, stop in pairwise(byte_offsets.tolist())
            )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_words:
            return self._cache.expand(TokenizedTexts.between_spaces(texts))
        encoded = self._encode_texts(texts.to_pylist())
        return np.fromiter(chain(*encoded), np.int32), sizes_to_offsets(
            list(map(len, encoded))
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    chunk_ids: int = 1 << 16,
    planes: int = BYTE_PLANES,
) -> list[Shard]:
    """Tokenize each row, append `eos_id`, and write all ids to an empty folder in ascending order of `doc_id`.

    A null or empty text produces only `eos_id`. Rows with the same `doc_id` are ordered by text, and null ids sort
    first and are written as -1. Empty input produces a manifest with no shards.
    """
    ship_library(docs.sparkSession)
    target = create_empty_folder(docs.sparkSession, folder)
    target_path = target.path
    definition = Path(tokenizer_path).read_text("utf-8")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        )
        if (first_batch := next(sub_batches, None)) is None:
            return
        name = f"shard-{first_batch['shard'][0].as_py():08d}.tokens"
        with create_file(target_path, name) as stream:
            writer = PlaneWriter(stream, chunk_ids, planes)
            for sub_batch in chain([first_batch], sub_batches):
                ids, offsets = _get_encoder(definition).encode(sub_batch["text"])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                writer.add(
                    sub_batch["doc_id"].fill_null(-1).to_numpy(),
                    np.diff(offsets) + 1,
                    ids_with_eos,
                )
            writer.finish()
        yield pa.record_batch({"name": [name], "n_ids": [writer.n_ids]})

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    ranges = IdRanges.of(docs)
    partitioned = texts.withColumn(
        "shard", ranges.number(col("doc_id"))
    ).repartitionById(len(ranges.tops), "shard")
    files = sorted(
        partitioned.sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_shard, "name string, n_ids long")
        .collect()
    )
    starts = accumulate((file.n_ids for file in files), initial=0)
    shards = [Shard(file.name, start, file.n_ids) for file, start in zip(files, starts)]
    target.create(
        _MANIFEST, json.dumps([shard._asdict() for shard in shards], indent=1)
    )
    return shards


def _parse_manifest(manifest: str | bytes) -> list[Shard]:
    return [Shard(**entry) for entry in json.loads(manifest)]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, global `start` offset, `n_tokens`, and `ids` as little-endian uint32."""
    ship_library(spark)
    source = Folder(spark, folder)
    source_uri = source.uri()
    shards = _parse_manifest(source.read_text(_MANIFEST))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shards[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            with open_file(f"{source_uri}/{shard.name}") as file:
                reader = PlaneReader(file)
                offsets = sizes_to_offsets(reader.lengths)
                for row_slice in slice_by_size(reader.lengths, _ID_BATCH_SIZE):
                    ids = reader.read(
                        int(offsets[row_slice.start]), int(offsets[row_slice.stop])
                    )
                    byte_offsets = (
                        ID_TYPE.itemsize * sizes_to_offsets(reader.lengths[row_slice])
                    ).astype(np.int32)
                    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[row_slice],
                            "start": shard.start + offsets[row_slice],
                            "n_tokens": reader.lengths[row_slice],
                            "ids": pa.Array.from_buffers(
                                pa.binary(), len(byte_offsets) - 1, buffers
                            ),
                        }
                    )

    shard_indices = spark.range(len(shards), numPartitions=max(len(shards), 1))
    return shard_indices.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(folder: str, start: int, stop: int) -> np.ndarray:
    """Read a range of the global token sequence, such as one training sample.

    Requires no Spark session and reads only the chunks that overlap the range.
    """
    with open_file(f"{folder}/{_MANIFEST}") as manifest:
        shards = _parse_manifest(manifest.read())
    parts = [np.empty(0, ID_TYPE)]
    for shard in shards:
        if shard.start < stop and start < shard.start + shard.n_ids:
            with open_file(f"{folder}/{shard.name}") as file:
                parts.append(
                    PlaneReader(file).read(start - shard.start, stop - shard.start)
                )
    return np.concatenate(parts)
