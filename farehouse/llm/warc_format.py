"""Encode and decode WARC records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

from farehouse.errors import InvalidInputError

# The magic bytes of a gzip member, and the zlib wbits value that selects the gzip format.
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
# Maximum size of a stored (uncompressed) DEFLATE block.
STORED_BLOCK_BYTES = 65_535
BLANK_LINE = b"\r\n\r\n"
BUFFER_BYTES = 1 << 20
STEP_BYTES = 1 << 13


class Record(NamedTuple):
    """A WARC record: its byte range in the file, headers keyed by lowercase name, and content block."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP header stripped."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def base32_sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(
    headers: Mapping[str, object], block: bytes, level: int = 6
) -> bytes:
    """Serialize a record as a single gzip member, omitting headers whose value is ``None``."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    return (
        compressor.compress(header_bytes + BLANK_LINE + block + BLANK_LINE)
        + compressor.flush()
    )


class ArchiveReader:
    """Reads WARC records from an open file, starting at any byte offset."""

    def __init__(self, file: pa.NativeFile, path: str):
        self.file = file
        self.path = path
        self.size = file.size()
        self.buffer, self.buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in ``[start, stop)``, reading each in full even if it ends past ``stop``.

        Validation continues for one stored block past the last record, so corruption that would make
        the next split skip a real record always raises an error here.
        """
        offset = self._first_offset(start, stop) if start else 0
        if offset is None:
            return
        while offset < min(stop, self.size) and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if not self._starts_chain(offset):
            raise InvalidInputError(
                f"{self.path} is damaged, or not gzipped record by record, from byte {offset} on"
            )

    def _first_offset(self, start: int, stop: int) -> int | None:
        """Return the offset of the first record that starts in the range, or ``None`` if there is none.

        The magic bytes can occur by chance, and a payload that is itself an archive may be stored
        uncompressed with valid gzip members inside. Only a real record starts a contiguous chain of
        records that is longer than a stored block or reaches the end of the file.
        """
        for chunk_start in range(start, stop, STEP_BYTES):
            chunk = bytes(
                self._read(
                    chunk_start,
                    min(STEP_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1,
                )
            )
            position = -1
            while (position := chunk.find(GZIP_MAGIC, position + 1)) >= 0:
                if self._starts_chain(chunk_start + position):
                    return chunk_start + position
        return None

    def _starts_chain(self, offset: int) -> bool:
        target_offset = min(offset + STORED_BLOCK_BYTES + 1, self.size)
        while offset < target_offset and (record := self._record_at(offset)):
            offset = record.end
        return offset >= target_offset

    def _record_at(self, offset: int) -> Record | None:
        """Parse the gzip member at ``offset``. Return ``None`` unless it is a record with a valid checksum and length."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            compressed = self._read(end, STEP_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
            end += len(compressed) - len(decompressor.unused_data)
        header_bytes, _, body = bytes(content).partition(BLANK_LINE)
        unfolded = (
            header_bytes.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {
            name.strip().lower(): value.strip(" \t") for name, _, value in fields
        }
        length = headers.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != BLANK_LINE:
            return None
        return Record(offset, end, headers, body[: int(length)])

    def _read(self, offset: int, size: int) -> memoryview:
        stop = min(offset + size, self.size)
        if offset < self.buffer_start or stop > self.buffer_start + len(self.buffer):
            self.buffer, self.buffer_start = (
                self.file.read_at(BUFFER_BYTES, offset),
                offset,
            )
        return memoryview(self.buffer)[
            offset - self.buffer_start : stop - self.buffer_start
        ]
