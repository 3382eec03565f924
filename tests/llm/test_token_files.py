"""Tests that token files round-trip the exact ids the tokenizer produces for unsplit texts."""

from __future__ import annotations

import io
import zlib
from itertools import accumulate, chain

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.samples import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.datasets import read_table
from tillhouse.llm.plane_format import BIT_PLANES, BYTE_PLANES, PlaneReader, PlaneWriter
from tillhouse.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tillhouse.llm.word_cache import get_tokenizer_path


def reference_contents(
    rows: list[tuple], tokenizer_name: str
) -> list[tuple[int, int, int, bytes]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    return [
        (
            -1 if doc_id is None else doc_id,
            start,
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, encoded), initial=0), encoded
        )
    ]


def build_plane_file(ids: np.ndarray, ids_per_chunk: int, planes: int) -> bytes:
    stream = io.BytesIO()
    writer = PlaneWriter(stream, ids_per_chunk, planes)
    writer.add(np.array([1]), np.array([len(ids)]), ids)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize(
    ("name", "planes"),
    [("word_bpe_49k.json", BYTE_PLANES), ("byte_bpe_50k.json", BIT_PLANES)],
)
def test_edge_case_rows_round_trip_in_order_and_support_range_reads(
    spark, target, name, planes
):
    shards = write_token_files(
        make_documents_df(spark, edge_case_rows()),
        target,
        get_tokenizer_path(name),
        2,
        999,
        planes,
    )
    expected = reference_contents(edge_case_rows(), name)
    assert len(shards) > 1 and collect_sorted_rows(
        read_token_files(spark, target)
    ) == sorted(expected)
    expected_ids = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    for start, stop in chain(
        [(0, 10**9), (5, 5), (998, 3001)],
        ((s.start - 2, s.start + 2) for s in shards[1:]),
    ):
        assert np.array_equal(
            read_token_range(target, start, stop), expected_ids[start:stop]
        )


def test_sample_corpus_ids_match_reference_tokenizer(spark, sample_dir):
    contents = reference_contents(
        collect_sorted_rows(read_table(spark, sample_dir), "doc_id", "text"),
        "word_bpe_49k.json",
    )
    expected = [(*index_entry, zlib.crc32(ids)) for *index_entry, ids in contents]
    assert (
        collect_sorted_rows(queries.token_file_contents(spark, sample_dir)) == expected
    )


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, target):
    args = (
        make_documents_df(spark, []),
        target,
        get_tokenizer_path("word_bpe_49k.json"),
        2,
    )
    assert (
        write_token_files(*args) == [] and read_token_files(spark, target).count() == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


@pytest.mark.parametrize("planes", [BYTE_PLANES, BIT_PLANES])
@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 1000])
def test_round_trips_full_uint32_range(planes, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, np.uint32)
    assert np.array_equal(
        PlaneReader(io.BytesIO(build_plane_file(ids, 64, planes))).read(0, count), ids
    )


def test_byte_planes_compress_near_entropy_bound_unlike_raw_ids():
    ids = np.random.default_rng(0).integers(0, 50_000, 200_000, np.uint32)
    entropy_bytes = len(ids) * np.log2(50_000) / 8
    assert (
        len(build_plane_file(ids, 1 << 16, BYTE_PLANES))
        < 1.05 * entropy_bytes
        < len(zstandard.compress(ids.tobytes()))
    )


def test_corrupt_chunk_is_detected_and_other_chunks_remain_readable():
    ids = np.arange(1000, dtype=np.uint32)
    file_bytes = build_plane_file(ids, 100, BYTE_PLANES)
    reader = PlaneReader(io.BytesIO(file_bytes[:30] + b"?" + file_bytes[31:]))
    assert np.array_equal(reader.read(100, 1000), ids[100:])
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    for corrupted in (file_bytes[:-1], file_bytes[:-40] + b"?" + file_bytes[-39:]):
        with pytest.raises(ValueError, match="token file"):
            PlaneReader(io.BytesIO(corrupted))
