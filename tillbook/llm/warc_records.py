"""Encode WARC records (ISO 28500) as gzip members and locate them by byte range."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"

# Maximum number of bytes that deflate stores uncompressed before inserting another block header.
STORED_BLOCK_BYTES = 65_535

_READ_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when no valid record is found at an expected record boundary."""


class Record(NamedTuple):
    """A WARC record with lowercase header names and the byte range of its gzip member in the file."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting headers whose value is None."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP
    )


class Archive:
    """A reader for an open `.warc.gz` file that can start at any byte offset."""

    def __init__(self, file: pa.NativeFile, name: str):
        self.file = file
        self.name = name
        self.size = file.size()
        self.window_start, self.window = 0, b""

    def records_starting_in(self, start: int, end: int) -> Iterator[Record]:
        """Yield each record that starts in the range, reading it in full even if it extends past `end`.

        The first record after the range must pass the same check that the next reader uses to locate it.
        This ensures that corruption always raises an error in some reader instead of silently dropping a record.
        """
        offset = self._first_record(start, end) if start else 0
        if offset is None:
            return
        while offset < end and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if not self._starts_chain(offset):
            raise CorruptArchiveError(
                f"{self.name} is damaged at or just after byte {offset}"
            )

    def _first_record(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, end, _READ_BYTES):
            data = self._read(
                chunk_start, min(_READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            magic_index = data.find(GZIP_MAGIC)
            while magic_index >= 0:
                if self._starts_chain(chunk_start + magic_index):
                    return chunk_start + magic_index
                magic_index = data.find(GZIP_MAGIC, magic_index + 1)
        return None

    def _starts_chain(self, start: int) -> bool:
        """Return whether contiguous valid records run from `start` to EOF, or for longer than a stored block.

        An archive nested in a payload exposes valid gzip members wherever deflate stored it uncompressed,
        but that run of false positives ends at the next block header.
        """
        offset = start
        while offset < self.size and offset - start <= STORED_BLOCK_BYTES:
            record = self._record_at(offset)
            if record is None:
                return False
            offset = record.end
        return True

    def _record_at(self, start: int) -> Record | None:
        """Parse the record at `start`. Return None unless its gzip checksum, WARC header and block length are valid."""
        decompressor = zlib.decompressobj(_GZIP)
        content = bytearray()
        offset = start
        try:
            while not decompressor.eof:
                data = self._read(offset, min(4096 + offset - start, _READ_BYTES))
                content += decompressor.decompress(data)
                offset += len(data)
                if not data or not b"WARC/".startswith(content[:5]):
                    return None
        except zlib.error:
            return None
        raw_header, _, body = bytes(content).partition(_BLANK_LINE)
        lines = (
            raw_header.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
            .split("\r\n")[1:]
        )
        headers = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = headers.get("content-length", "")
        if (
            not (length.isdecimal() and len(length) < 20)
            or body[int(length) :] != _BLANK_LINE
        ):
            return None
        return Record(
            start, offset - len(decompressor.unused_data), headers, body[: int(length)]
        )

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        if offset < self.window_start or end > self.window_start + len(self.window):
            self.window_start, self.window = offset, self.file.read_at(
                max(length, _READ_BYTES), offset
            )
        return self.window[offset - self.window_start : end - self.window_start]
