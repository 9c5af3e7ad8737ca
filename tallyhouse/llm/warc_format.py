"""Parsing and serialization of WARC records (ISO 28500) and their HTTP responses (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping

BLANK_LINE = b"\r\n\r\n"
RECORD_START = b"WARC/"

# Maximum size of a single value in Spark.
MAX_BLOCK_BYTES = 2**31 - 1

HeaderFields = dict[str, str]

_INTEGER = re.compile(r"-?[0-9]{1,19}")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class WarcFormatError(ValueError):
    """Malformed WARC or HTTP data. The message is short enough to use as a grouping key."""


def format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the start line and non-null header fields, followed by a blank line."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def parse_headers(lines: Iterable[bytes]) -> HeaderFields:
    """Parse headers up to the first blank line, lowercasing names and joining folded lines."""
    fields, name = {}, None
    for raw_line in lines:
        line = raw_line.decode(errors="replace").strip()
        if not line:
            break
        if raw_line[0] in b" \t" and name:
            fields[name] += f" {line}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.lstrip()
    return fields


def number(text: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, or return None if it is not one."""
    is_int64 = text and _INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


class _ConcatenatedStream(io.RawIOBase):
    """Exposes an iterable of byte chunks as a single readable stream."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[HeaderFields, bytes | WarcFormatError]]:
    """Yield each record's header fields and content block from an arbitrarily chunked archive.

    Records are delimited by Content-Length, so a block may contain a nested archive. Malformed data
    yields a `WarcFormatError` in place of the block, and parsing resumes at the next line that
    starts a record.
    """
    stream = io.BufferedReader(_ConcatenatedStream(chunks))
    skipping = False
    for line in stream:
        if line.startswith(RECORD_START):
            fields = parse_headers(stream)
            size = number(fields.get("content-length"))
            skipping = size is None or not 0 <= size <= MAX_BLOCK_BYTES
            if skipping:
                yield fields, WarcFormatError("bad content length")
            else:
                block = stream.read(size)
                yield fields, (
                    block if len(block) == size else WarcFormatError("truncated record")
                )
        elif line.strip() and not skipping:
            skipping = True
            yield {}, WarcFormatError("bytes outside any record")


def encode_chunked(body: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        *(
            body[offset : offset + chunk_bytes]
            for offset in range(0, len(body), chunk_bytes)
        ),
        b"",
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)


def decode_chunked(encoded: bytes) -> bytes:
    """Decode chunked transfer encoding, discarding chunk extensions and trailer fields."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_SIZE.match(encoded, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if end > len(encoded) or not (line_end := _LINE_END.match(encoded, end)):
            break
        chunks.append(encoded[chunk_header.end() : end])
        offset = line_end.end()
    raise WarcFormatError("broken chunked framing")


def parse_response(block: bytes) -> tuple[int, HeaderFields, bytes]:
    """Parse an HTTP response into its status code, header fields and payload.

    Content encodings such as gzip are not decoded.
    """
    status = _STATUS_LINE.match(block)
    headers_end = _END_OF_HEADERS.search(block)
    if not status or not headers_end:
        raise WarcFormatError("not an HTTP response")
    fields = parse_headers(block[: headers_end.start()].splitlines()[1:])
    body = block[headers_end.end() :]
    if body and fields.get("transfer-encoding", "").lower().endswith("chunked"):
        body = decode_chunked(body)
    return int(status[1]), fields, body


def verify_digest(expected_digest: str | None, payload: bytes) -> None:
    """Verify a hex or Base32 `algorithm:value` digest. Unknown algorithms are not checked."""
    algorithm, _, value = (expected_digest or "").lower().rstrip("=").partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, payload).digest()
        if value != digest.hex() and value != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcFormatError("payload digest differs")
