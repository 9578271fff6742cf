"""Read and write web archive records (WARC, ISO 28500), uncompressed or with one gzip member per record.

Members written by this module store their length in a gzip extra field, which other readers ignore.
This lets our reader decompress only a record's headers and skip the rest unless it is requested.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# Gzip header with no timestamp or OS, up to the four-byte value of its only extra field, "ML" (member length).
_SIZED_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x08\x00ML\x04\x00"
)
_MEMBER_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + 4
_HEADER_READ_BYTES = 512


class WarcError(ValueError):
    """Raised when the input is truncated or is not a valid WARC archive."""


class WarcRecord(NamedTuple):
    """A WARC record with lowercased header names. Its block is readable only until the next record is requested."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record and set its Content-Length.

    Null headers are omitted, and line breaks in headers are percent-encoded.
    """
    fields = {
        name: value
        for name, value in headers.items()
        if value is not None and name.lower() != "content-length"
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join((header_text.encode(), _BLANK_LINE, block, _BLANK_LINE))


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own length in the header."""
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record) % (1 << 32))
    return b"".join(
        (
            _SIZED_MEMBER_PREFIX,
            struct.pack("<I", _MEMBER_HEADER_BYTES + len(compressed) + len(trailer)),
            compressed,
            trailer,
        )
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a buffered, seekable stream. Gzip members from other writers are fully decompressed."""
    offset = stream.tell()
    while (header := stream.read(_MEMBER_HEADER_BYTES)).startswith(
        _SIZED_MEMBER_PREFIX
    ):
        size = int.from_bytes(header[len(_SIZED_MEMBER_PREFIX) :], "little")
        yield _parse_sized_member(
            header + _read_exactly(stream, size - _MEMBER_HEADER_BYTES)
        )
        offset += size
    stream.seek(offset)
    yield from _read_uncompressed_records(
        gzip.GzipFile(fileobj=stream, mode="rb")
        if header.startswith(_GZIP_MAGIC)
        else stream
    )


def parse_http_message(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP message into (status, headers, raw body). The status is None unless the message is a response."""
    stream = io.BytesIO(block)
    version, _, rest = stream.readline().partition(b" ")
    status = (
        int(rest[:3]) if version.startswith(b"HTTP/") and rest[:3].isdigit() else None
    )
    return status, _read_fields(stream), stream.read()


def _parse_sized_member(member: bytes) -> WarcRecord:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = decompressor.decompress(member, _HEADER_READ_BYTES)
    while _BLANK_LINE not in buffer and decompressor.unconsumed_tail:
        buffer += decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
    stream = io.BytesIO(buffer)
    headers = _read_headers(stream.readline(), stream)

    def read_block() -> bytes:
        rest = stream.read() + decompressor.decompress(decompressor.unconsumed_tail)
        return _read_exactly(io.BytesIO(rest), int(headers["content-length"]))

    return WarcRecord(headers, read_block)


def _read_uncompressed_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    for line in iter(stream.readline, b""):
        if line.strip():
            headers = _read_headers(line, stream)
            content_length = int(headers["content-length"])
            block_end = stream.tell() + content_length
            yield WarcRecord(headers, partial(_read_exactly, stream, content_length))
            if stream.tell() < block_end:
                stream.seek(block_end - 1)
                _read_exactly(stream, 1)


def _read_headers(first_line: bytes, stream: BinaryIO) -> dict[str, str]:
    headers = _read_fields(stream) if first_line.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise WarcError(f"no record with a length starts at {first_line[:40]!r}")
    return headers


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to an empty line, joining folded lines with a space and repeated fields with a comma."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(max(size, 0))
    if len(content) != size:
        raise WarcError("the archive ends within a record")
    return content
