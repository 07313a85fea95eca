"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

# Deflate stores incompressible data, such as an archive inside a payload, verbatim in blocks of at
# most this size. Each block has a header, so a contiguous run of nested records can't be longer.
MAX_STORED_BLOCK = 65_535

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13


class CorruptArchiveError(ValueError):
    """Raised when an archive contains invalid data where a record should start."""


class Record(NamedTuple):
    """A WARC record and the byte range of its gzip member. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def head_and_payload(self) -> tuple[bytes | None, bytes]:
        """Split the block into HTTP headers (None for a non-HTTP block) and payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, self.block
        http_head, _, payload = self.block.partition(BLANK_LINE)
        return http_head, payload


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record as a single gzip member."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WBITS
    )


class Archive:
    """A reader for an open WARC file that can locate records from any byte offset."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(
        self, start: int, end: int, skip_damaged: bool = False
    ) -> Iterator[Record]:
        """Yield the records that start in the byte range, even if they extend past its end."""
        end = min(end, self._size)
        offset = self._first_record(start, end) if start else 0
        while offset < end:
            record = self._record_at(offset)
            if record:
                yield record
                offset = record.end
            elif skip_damaged:
                offset = self._first_record(offset + 1, end)
            # Look ahead: the next split would silently skip records just before corrupt data.
            if not skip_damaged and not (
                record and (offset < end or self._follows_on(offset))
            ):
                raise CorruptArchiveError(
                    f"{self._name} is damaged at or soon after byte {offset}"
                )

    def _first_record(self, offset: int, end: int) -> int:
        """Return the offset of the first record in the range, or `end` if there is none."""
        while offset < end:
            magic_index = self._read(offset, _INFLATE_BYTES + len(GZIP_MAGIC)).find(
                GZIP_MAGIC
            )
            if magic_index < 0:
                offset += _INFLATE_BYTES
            elif offset + magic_index < end and self._follows_on(offset + magic_index):
                return offset + magic_index
            else:
                offset += magic_index + 1
        return end

    def _follows_on(self, offset: int) -> bool:
        """Check that valid records run from `offset` to EOF or far enough to rule out nesting."""
        lookahead_end = min(offset + MAX_STORED_BLOCK + 1, self._size)
        while offset < lookahead_end:
            if not (record := self._record_at(offset)):
                return False
            offset = record.end
        return True

    def _record_at(self, start: int) -> Record | None:
        """Decode the record at `start`.

        Returns None if its gzip header, checksum, WARC header or content length is invalid.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            chunk = self._read(offset, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
            offset += len(chunk)
        header_bytes, _, body = bytes(content).partition(BLANK_LINE)
        headers = _parse_headers(header_bytes)
        length = headers.get("content-length", "")
        if "warc-type" not in headers or not length.isdecimal():
            return None
        if body[int(length) :] != BLANK_LINE:
            return None
        return Record(
            start, offset - len(decompressor.unused_data), headers, body[: int(length)]
        )

    def _read(self, offset: int, num_bytes: int) -> bytes:
        buffer_end = self._buffer_start + len(self._buffer)
        if (
            offset < self._buffer_start
            or min(offset + num_bytes, self._size) > buffer_end
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + num_bytes
        ]


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}
