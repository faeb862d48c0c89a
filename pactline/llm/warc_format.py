"""Serialize and parse individual WARC (ISO 28500) records."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

Fields = list[tuple[str, str]]

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 1 << 20
_BLANK_LINE = b"\r\n\r\n"
_RECORD_HEADER_PATTERN = re.compile(rb"\s*WARC/.*\n((?:[^\r\n].*\n)*)\r?\n")
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_LINE_FOLD_PATTERN = re.compile(r"\n[ \t]+")


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def format_message(
    first_line: str, fields: Iterable[tuple[str, object]], body: bytes
) -> bytes:
    """Serialize an HTTP message. WARC records use the same layout."""
    return b"".join(
        [first_line.encode(), b"\r\n", format_fields(fields), b"\r\n", body]
    )


def format_record(headers: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a complete WARC record, adding its ``Content-Length`` header."""
    headers = [*headers, ("Content-Length", len(block))]
    return format_message("WARC/1.1", headers, block + _BLANK_LINE)


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member so readers can seek directly to it."""
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS, memLevel=6)
    return compressor.compress(record) + compressor.flush()


def parse_fields(lines: bytes) -> Fields:
    """Parse lines into ordered (lowercase name, value) pairs, unfolding continuation lines."""
    unfolded = _LINE_FOLD_PATTERN.sub(
        " ", lines.decode(errors="replace").replace("\r", "")
    )
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in parts if colon
    ]


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's headers and content block from an archive split into arbitrary chunks."""
    buffer, headers, length = bytearray(), None, 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if headers is None and (
                header_match := _RECORD_HEADER_PATTERN.match(buffer)
            ):
                headers = parse_fields(header_match[1])
                length = int(dict(headers).get("content-length", -1))
                del buffer[: header_match.end()]
            if headers is None or not 0 <= length <= len(buffer):
                break
            yield headers, bytes(buffer[:length])
            headers = None
            del buffer[:length]
        if length < 0 or headers is None and len(buffer) > _MAX_HEADER_BYTES:
            raise ValueError("a record has no proper header")
    if headers is not None or buffer.strip():
        raise ValueError("the last record is incomplete")


def parse_block(content_type: str, block: bytes) -> tuple[str | None, Fields, bytes]:
    """Split a content block into its HTTP request or status line, fields and raw payload."""
    if content_type.startswith("application/warc-fields"):
        return None, parse_fields(block), b""
    if not content_type.startswith("application/http"):
        return None, [], block
    head, *payload = _HEADER_END_PATTERN.split(block, maxsplit=1)
    first_line, _, lines = head.partition(b"\n")
    return (
        first_line.decode(errors="replace").strip(),
        parse_fields(lines),
        b"".join(payload),
    )
