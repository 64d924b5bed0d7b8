"""Parse and serialize individual WARC records. Headers are parsed eagerly; content blocks are decoded lazily."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose only extra field, "sl", stores the member's compressed and uncompressed lengths.
MEMBER_HEADER = struct.Struct("<4s6x6sII")
DEFLATE_WITH_EXTRA = b"\x1f\x8b\x08\x04"
SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
COMPRESSION_LEVEL = 4


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated mid-record or has invalid data where a record should start."""


class Record:
    """A WARC record backed by an open stream. It is readable only until the iterator advances."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.headers = _fields(iter(stream.readline, b""))
        if not self.headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        self.unread = int(self.headers["content-length"])

    @cached_property
    def http(self) -> tuple[int | None, dict[str, str]]:
        """The HTTP status and headers, or ``(None, {})`` if the content block is not an HTTP message."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, {}
        status_match = re.match(rb"HTTP/\S+ +(\d{3})", self._read_line())
        return status_match and int(status_match[1]), _fields(
            iter(self._read_line, b"")
        )

    @cached_property
    def payload(self) -> bytes:
        """The content block with any HTTP headers and chunked transfer encoding removed."""
        is_chunked = self.http[1].get("transfer-encoding", "").lower() == "chunked"
        body = self._stream.read(self.unread)
        if len(body) < self.unread:
            raise CorruptArchiveError("a record is cut short")
        return _decode_chunked_body(body) if is_chunked else body

    def _read_line(self) -> bytes:
        line = self._stream.readline(self.unread)
        self.unread -= len(line)
        return line


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped WARC file.

    Unread content is skipped with a seek in uncompressed files and in gzip members that store their length.
    Other gzip files must be decompressed to find the next record, but the skipped content is not parsed.
    """
    while length := _member_length(file):
        end_offset = file.tell() + length
        if record := _next_record(io.BufferedReader(_GzipMemberReader(file), 512)):
            yield record
        _skip_to(file, end_offset)
    stream = gzip.GzipFile(fileobj=file) if _peek(file, 2) == GZIP_MAGIC else file
    while record := _next_record(stream):
        end_offset = stream.tell() + record.unread
        yield record
        if stream.tell() < end_offset:
            _skip_to(stream, end_offset)


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        encode_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def encode_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize headers, omitting null fields. Line breaks are percent-encoded to prevent header injection."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    ).encode()


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a standard gzip member that stores its length so :func:`read_records` can skip it."""
    body = zlib.compress(record, COMPRESSION_LEVEL, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        MEMBER_HEADER.pack(
            DEFLATE_WITH_EXTRA,
            SKIP_LENGTHS,
            MEMBER_HEADER.size + len(body),
            len(record),
        )
        + body
    )


class _GzipMemberReader(io.RawIOBase):
    """A raw stream that decompresses a single gzip member on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._state = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._state.eof:
            compressed = self._state.unconsumed_tail or self._file.read(len(buffer))
            data = self._state.decompress(compressed, len(buffer))
            if not compressed and not data:
                raise CorruptArchiveError("a gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)


def _peek(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    file.seek(-len(data), io.SEEK_CUR)
    return data


def _member_length(file: BinaryIO) -> int | None:
    prefix, extra, length, _ = MEMBER_HEADER.unpack(
        _peek(file, MEMBER_HEADER.size).ljust(MEMBER_HEADER.size, b"\0")
    )
    return length if (prefix, extra) == (DEFLATE_WITH_EXTRA, SKIP_LENGTHS) else None


def _skip_to(stream: BinaryIO, end_offset: int) -> None:
    stream.seek(end_offset - 1)
    if not stream.read(1):
        raise CorruptArchiveError("a record is cut short")


def _next_record(stream: BinaryIO) -> Record | None:
    for line in iter(stream.readline, b""):
        if line.startswith(b"WARC/"):
            return Record(stream)
        if line.strip():
            raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
    return None


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to the first empty line, keyed by lowercase name. Duplicate fields keep the last value."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if name and text[0] in " \t":
            fields[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not validly chunked.

    Some crawlers store the decoded body but keep the ``Transfer-Encoding`` header.
    """
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,8})(;.*)?\s*", stream.readline()
    ):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(chunk_size))
        stream.readline()
    return body
