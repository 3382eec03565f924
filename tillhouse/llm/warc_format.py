"""Read and write WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

HEADER_TERMINATOR = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive's framing is invalid and the remaining data cannot be read reliably."""


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in the WARC `sha1:<base32>` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def decode_digest(digest: str) -> bytes:
    """Decode a base32 or hex `algorithm:value` digest, raising `ValueError` for any other encoding."""
    algorithm, _, value = digest.partition(":")
    if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
        return bytes.fromhex(value)
    return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def _digest_matches(digest: str | None, data: bytes) -> bool:
    try:
        return digest is None or hashlib.new(
            digest.partition(":")[0], data
        ).digest() == decode_digest(digest)
    except ValueError:
        return False


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines and lowercasing names."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


class Record(NamedTuple):
    """A WARC record with the file offset of its gzip member."""

    offset: int
    fields: dict[str, str]
    block: bytes

    def message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers (empty for a non-HTTP block) and the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(HEADER_TERMINATOR)
        return _fields(header), payload

    def fault(self, payload: bytes) -> str | None:
        """Return an error message for the first digest mismatch, or None.

        The payload digest of a revisit record is skipped because it refers to another record.
        """
        if not _digest_matches(self.fields.get("warc-block-digest"), self.block):
            return "the block does not match its digest"
        if self.fields.get("warc-type") != "revisit":
            if not _digest_matches(self.fields.get("warc-payload-digest"), payload):
                return "the payload does not match its digest"
        return None


def build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding its length and block digest and omitting None fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        header.encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR,
        wbits=_GZIP_WBITS,
    )


class ArchiveReader:
    """Streaming WARC reader that holds at most one record in memory."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream, self._compressed = stream, b""

    def __iter__(self) -> Iterator[Record]:
        while self._has_input():
            self.offset = self._stream.tell() - len(self._compressed)
            yield self._record(self._member())

    def _has_input(self) -> bool:
        self._compressed = self._compressed or self._stream.read(_READ_BYTES)
        return bool(self._compressed)

    def _member(self) -> Iterator[bytes]:
        """Decompress the next gzip member in chunks of bounded size."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self._has_input():
                raise CorruptArchiveError("the file ends inside a record")
            try:
                chunk = decompressor.decompress(self._compressed, _INFLATE_BYTES)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the gzip member is damaged: {error}"
                ) from error
            self._compressed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk

    def _record(self, chunks: Iterator[bytes]) -> Record:
        buffer = bytearray()
        for chunk in chunks:
            buffer += chunk
            if HEADER_TERMINATOR in buffer or len(buffer) > _MAX_HEADER_BYTES:
                break
        header, separator, body = buffer.partition(HEADER_TERMINATOR)
        fields = _fields(header)
        if not (
            separator
            and header.startswith(b"WARC/")
            and fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(
                "the record has no WARC header with a content length"
            )
        length = int(fields["content-length"])
        for chunk in chunks:
            body += chunk
            if len(body) > length + len(HEADER_TERMINATOR):
                break
        if body[length:] != HEADER_TERMINATOR:
            raise CorruptArchiveError(
                "the gzip member does not end where the content length says"
            )
        return Record(self.offset, fields, bytes(body[:length]))
