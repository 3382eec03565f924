"""Write web pages to WARC archives, and read archives into a DataFrame.

Each task writes or reads whole archives as a stream. Payloads are deduplicated by digest alone, and
duplicates are stored once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import SLICE_BYTES, slice_texts, sanitize_text
from tillhouse.llm.executors import (
    create_file,
    create_empty_folder,
    open_file,
    ship_library,
)
from tillhouse.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    Record,
    decode_digest,
    build_gzip_member,
    labelled_digest,
)
from tillhouse.operators.joins import join_with_size_check, lookup
from tillhouse.storage import scratch_folder, written

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "fault": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROW_BYTES = 1000


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = labelled_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original["page_id"], digest, date)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["WARC-Refers-To-Page-ID"] = original["page_id"]
    return build_gzip_member(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _find_revisits(pages: DataFrame, min_bytes: int, scratch_dir: str) -> DataFrame:
    """Return `page_id` and `content` for each page with a duplicate payload, plus the `original` that stores it."""
    digests = written(
        pages.where(length("payload") >= min_bytes).drop("payload"),
        f"{scratch_dir}/digests",
    )
    max_page = F.max(struct("page_id", "url"))
    originals = digests.groupBy("content").agg(
        max_page.alias("original"), F.count("*").alias("n")
    )
    duplicate_digests = written(
        originals.where("n > 1").drop("n"), f"{scratch_dir}/originals"
    )
    revisits = lookup(digests, duplicate_digests, ["content"], "inner").where(
        "NOT page_id <=> original.page_id"
    )
    return written(revisits.drop("url").distinct(), f"{scratch_dir}/revisits")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to an empty folder and return the record count.

    Among pages that share a payload of at least `min_revisit_bytes`, those with the maximum id become response
    records and the rest become revisit records; null ids sort lowest. A null `html` becomes an empty payload, and a
    null `url` becomes `about:blank`. Spaces and control characters in URLs are percent-encoded. Empty input produces
    no archives.
    """
    spark = pages.sparkSession
    ship_library(spark)
    target = create_empty_folder(spark, folder)
    target_path = target.path
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["payload"])
        )
        if (first_batch := next(sub_batches, None)) is not None:
            with create_file(
                target_path, f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            ) as archive:
                for sub_batch in chain([first_batch], sub_batches):
                    archive.write(
                        b"".join(
                            _build_page_record(page, date)
                            for page in sub_batch.to_pylist()
                        )
                    )
                    yield pa.record_batch({"records": [len(sub_batch)]})

    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    with scratch_folder(spark) as scratch_dir:
        joined = join_with_size_check(
            hashed_pages,
            _find_revisits(hashed_pages, min_revisit_bytes, scratch_dir),
            ["page_id", "content"],
            "left",
        )
        count = (
            joined.drop("content")
            .mapInArrow(write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
        )
    target.create("_SUCCESS", b"")
    return count or 0


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _record_to_row(record: Record) -> dict:
    fields, (http_headers, payload) = record.fields, record.message()
    is_revisit = fields.get("warc-type") == "revisit"
    row = {
        "offset": record.offset,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int64(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            _parse_int64(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "refers_to": _parse_int64(fields.get("warc-refers-to-page-id")),
        "fault": record.fault(payload),
    }
    with suppress(KeyError, ValueError):
        row["payload_digest"] = decode_digest(fields["warc-payload-digest"]).hex()
    return row


def _iter_archive_rows(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        reader = ArchiveReader(file)
        try:
            yield from map(_record_to_row, reader)
        except CorruptArchiveError as error:
            yield {"offset": reader.offset, "fault": str(error)}


def _iter_archive_batches(path: str, strict: bool) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for row in _iter_archive_rows(path):
        if strict and row["fault"]:
            raise CorruptArchiveError(
                f"{path}, at byte {row['offset']}: {row['fault']}"
            )
        rows.append(row | {"archive": path})
        batch_bytes += _ROW_BYTES + len(row.get("payload") or b"")
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the `.warc.gz` files at `path` into one `RECORD_SCHEMA` row per record, verifying all digests.

    A revisit record has a null `payload`, but carries the size and digest of the original. Corrupt data fails the
    job unless `strict` is false, in which case the error is reported in `fault`: reading continues after a digest
    mismatch, while a framing error skips the rest of that file.
    """
    ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path in batch["path"].to_pylist():
                yield from _iter_archive_batches(archive_path, strict)

    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return archives.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
