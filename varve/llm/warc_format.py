"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_COPY_BYTES = 1 << 20
_GZIP_WBITS = 31
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}.items()
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _RECORD_END


def build_http_header(content_length: int) -> bytes:
    """Build the status line and headers of a 200 OK HTML response with the given length."""
    template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return (template % content_length).encode()


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields, keyed by lowercase name, and the body."""
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r")
    return fields, b"".join(body)


def iter_compressed_records(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Read a decompressed stream, yielding each record's fields and the record as a gzip member.

    Records are delimited by Content-Length, so payloads may contain arbitrary bytes. Only one
    compressed record is held in memory at a time.
    """
    while header := _read_header(stream):
        fields, _ = split_header(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record states no length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        compressed = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _COPY_BYTES))):
                raise CorruptArchiveError("the last record is cut short")
            compressed.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*compressed, compressor.compress(_RECORD_END), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header, including its trailing blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES - len(header)):
        if line in (b"\r\n", b"\n"):
            if header:
                return bytes(header + line)
        elif header or line.startswith(b"WARC/"):
            header += line
        else:
            raise CorruptArchiveError("a record does not start with a WARC version")
    if header:
        raise CorruptArchiveError("a header does not end")
    return b""
