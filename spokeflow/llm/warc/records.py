"""Serialize, parse and locate individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), 1, GZIP_WBITS
    )


def parse_record(data: bytes) -> tuple[dict[str, str], int | None, bytes]:
    """Parse a record into its fields (keyed by lowercase name), HTTP status if any, and payload.

    The payload is the raw block without its HTTP headers. Raises ValueError for a corrupt record.
    """
    if data.startswith(_GZIP_MAGIC):
        try:
            data = zlib.decompress(data, GZIP_WBITS)
        except zlib.error as error:
            raise ValueError(f"damaged gzip member: {error}") from error
    fields, start, end = _parse_head(data)
    if end > len(data):
        raise ValueError("the record is cut short")
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, data[start:end]
    http_header, _, payload = data[start:end].partition(_BLANK_LINE)
    status_match = re.match(rb"HTTP/\S+ (\d{3})", http_header)
    return fields, status_match and int(status_match[1]), payload


def scan_record_ranges(
    file: pa.NativeFile, start: int, size: int
) -> Iterator[tuple[int, int]]:
    """Yield the offset and length of each record in an unindexed archive.

    At the first corrupt record, yield one final range of at most `_READ_BYTES` and stop scanning.
    """
    end = start + size
    while start < end:
        try:
            length = min(_record_length(file, start, end), end - start)
        except (ValueError, zlib.error):
            yield start, min(_READ_BYTES, end - start)
            return
        yield start, length
        start += length


def _record_length(file: pa.NativeFile, start: int, end: int) -> int:
    chunks = (
        file.read_at(min(_READ_BYTES, end - offset), offset)
        for offset in range(start, end, _READ_BYTES)
    )
    buffer = next(chunks)
    if not buffer.startswith(_GZIP_MAGIC):
        while (
            buffer.startswith(b"WARC/")
            and _BLANK_LINE not in buffer
            and (chunk := next(chunks, b""))
        ):
            buffer += chunk
        return _parse_head(buffer)[2] + len(_BLANK_LINE)
    decompressor = zlib.decompressobj(GZIP_WBITS)
    length = 0
    while buffer and not decompressor.eof:
        decompressor.decompress(buffer)
        length += len(buffer) - len(decompressor.unused_data)
        buffer = b"" if decompressor.eof else next(chunks, b"")
    return length


def _parse_head(data: bytes) -> tuple[dict[str, str], int, int]:
    """Return a record's header fields and the start and end offsets of its content block."""
    header_size = data.find(_BLANK_LINE)
    if header_size < 0 or not data.startswith(b"WARC/"):
        raise ValueError("no WARC record starts here")
    lines = re.sub(
        r"\r\n[ \t]+", " ", data[:header_size].decode(errors="replace")
    ).split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("the record states no length")
    start = header_size + len(_BLANK_LINE)
    return fields, start, start + int(fields["content-length"])
