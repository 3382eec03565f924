"""Tests for WARC archives: exact round trips, third-party files and deliberately corrupted archives."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows, generate_text
from tests.samples import make_df, sort_rows, collect_sorted_rows
from tillhouse.llm.warc import read_archives, write_archives
from tillhouse.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    build_gzip_member,
)


def make_pages_df(spark, rows):
    df = make_df(spark, rows, "page_id long, url string, html string").repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(0)))


def resource(block: bytes) -> bytes:
    return build_gzip_member({"WARC-Type": "resource"}, block)


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    output_dir = str(tmp_path / "crawl 100%")
    rows = [*edge_case_rows(), (70, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n")]
    assert write_archives(
        make_pages_df(spark, [(page_id, None, html) for page_id, html in rows]),
        output_dir,
        10**9,
    ) == len(rows)
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    expected = sort_rows(
        (page_id, data, len(data), hashlib.sha1(data).hexdigest())
        for page_id, data in payloads
    )
    records_df = read_archives(spark, output_dir)
    assert (
        collect_sorted_rows(
            records_df, "page_id", "payload", "payload_bytes", "payload_digest"
        )
        == expected
    )
    assert collect_sorted_rows(
        records_df.select("url", "record_type", "fault").distinct()
    ) == [("about:blank", "response", None)]


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_deduplicates_large_payloads_under_max_page_id(
    spark, target, setting, broadcast_bytes
):
    setting("spark.tillhouse.broadcastBytes", broadcast_bytes)
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (None, large_html),
        (1, large_html),
        (1, large_html),
        (7, large_html),
        (2, small_html),
        (3, small_html),
    ]
    write_archives(
        make_pages_df(
            spark,
            [
                (page_id, f"http://shop.test/a b\r\n{page_id}", html)
                for page_id, html in rows
            ],
        ),
        target,
    )
    records_df = read_archives(spark, target)
    assert collect_sorted_rows(
        records_df, "page_id", "record_type", "refers_to", "payload_bytes"
    ) == [
        (None, "revisit", 7, 1000),
        (1, "revisit", 7, 1000),
        (1, "revisit", 7, 1000),
        (2, "response", None, 999),
        (3, "response", None, 999),
        (7, "response", None, 1000),
    ]
    canonical_record = records_df.filter("page_id = 7").first()
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(target).glob("*.warc.gz")
    )
    assert canonical_record.url == "http://shop.test/a%20b%0D%0A7"
    assert (
        decompressed.count(large_html.encode()),
        decompressed.count(f"WARC-Refers-To: {canonical_record.record_id}".encode()),
    ) == (1, 3)


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, target):
    assert write_archives(make_pages_df(spark, []), target) == 0
    assert read_archives(spark, target).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), target)


def test_offsets_point_to_gzip_member_start_regardless_of_size():
    blocks = [
        b"",
        random.Random(0).randbytes(100_000),
        bytes(5_000_000),
        generate_text(1).encode(),
    ]
    archive = b"".join(map(resource, blocks))
    records = list(ArchiveReader(io.BytesIO(archive)))
    assert [record.block for record in records] == blocks
    assert [
        next(iter(ArchiveReader(io.BytesIO(archive[record.offset :])))).block
        for record in records
    ] == blocks


def test_parses_third_party_header_formatting(spark, tmp_path):
    digest = hashlib.sha256(b"note").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n  metadata\r\nWARC-Payload-Digest: sha256:{digest}\r\ncontent-length:4"
    (tmp_path / "other.warc.gz").write_bytes(
        gzip.compress(f"{header}\r\n\r\nnote\r\n\r\n".encode())
    )
    actual = collect_sorted_rows(
        read_archives(spark, str(tmp_path)),
        "record_type",
        "page_id",
        "payload",
        "payload_digest",
    )
    assert actual == [("metadata", None, b"note", digest)]


@pytest.mark.parametrize(
    "damage",
    [
        lambda member: member[:-9],
        lambda member: member[:-6] + b"\0\0" + member[-4:],
        lambda member: b"not gzip" + member,
        lambda member: gzip.compress(
            gzip.decompress(member).replace(b"Length: 5", b"Length: 4")
        ),
        lambda member: gzip.compress(
            gzip.decompress(member).replace(b"Length: 5", b"Length: 50")
        ),
        lambda member: gzip.compress(
            gzip.decompress(member).replace(b"WARC/", b"HTTP/")
        ),
        lambda member: gzip.compress(gzip.decompress(member) * 2),
    ],
)
def test_invalid_framing_raises_corrupt_archive_error(damage):
    with pytest.raises(CorruptArchiveError):
        list(ArchiveReader(io.BytesIO(resource(b"first") + damage(resource(b"block")))))


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    tampered = gzip.compress(
        gzip.decompress(resource(b"first")).replace(b"first", b"forst")
    )
    bad_digest_member = build_gzip_member(
        {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"second"
    )
    (tmp_path / "bad.warc.gz").write_bytes(
        tampered + bad_digest_member + resource(b"third") + resource(b"cut")[:20]
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archives(spark, str(tmp_path)).collect()
    records_df = read_archives(spark, str(tmp_path), strict=False)
    assert [
        row[1:] for row in collect_sorted_rows(records_df, "offset", "payload", "fault")
    ] == [
        (b"forst", "the block does not match its digest"),
        (b"second", "the payload does not match its digest"),
        (b"third", None),
        (None, "the file ends inside a record"),
    ]
