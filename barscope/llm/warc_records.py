"""Serialize and parse individual WARC records, each compressed as a separate gzip member.

Writes WARC 1.1. Reads WARC 1.0 and 1.1, including files produced by other crawlers.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, urljoin

GZIP_WBITS = 31
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Placeholder for a null or empty URL, since the WARC spec requires a target URI on every capture.
NO_TARGET = "about:invalid"

BLANK_LINE = b"\r\n\r\n"
HEADER_PATTERN = re.compile(r"\r\n([\w-]+):[ \t]*([^\r]*)")
BRACKETED_TARGET_PATTERN = re.compile(r"(?i)(target-uri:[ \t]*)<([^\r]*)>")
SHA1_DIGEST_PATTERN = re.compile(r"sha1:[A-Z2-7]{32}")
CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:.*chunked")
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")
REDIRECT_PATTERN = re.compile(r"HTTP/\S+ +30[12378]\b")
CANONICAL_LINK_PATTERN = re.compile(
    r"""(?i)<([^<>]*)>[^<>]*?;\s*rel\s*=\s*(?:"[^"]*)?\bcanonical\b"""
)

# A scan decompresses SCAN_BYTES at a time and buffers only the first MAX_HEAD_BYTES of each record.
SCAN_BYTES = 1 << 14
MAX_HEAD_BYTES = 1 << 22


class Capture(NamedTuple):
    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """``kind`` is response or revisit. A revisit has an ``original`` and no payload of its own."""

    kind: str
    capture: Capture
    original: Capture | None
    digest: str
    payload: bytes

    @classmethod
    def of(
        cls, capture: Capture, payload: bytes, original: Capture | None = None
    ) -> Record:
        """Create a response, or a revisit if given an ``original`` with the same payload."""
        kind, stored_payload = ("revisit", b"") if original else ("response", payload)
        return cls(kind, capture, original, digest_of(payload), stored_payload)


class CorruptArchiveError(ValueError):
    """Raised when stored data is inconsistent with the archive's headers or index."""


def target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding everything except visible ASCII."""
    return quote(url, safe=string.punctuation) if url else NO_TARGET


def digest_of(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_member(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: barscope\r\nformat: WARC File Format 1.1\r\n", level=1
    )


def build_capture_member(
    record: Record, content_length: int, date: str, level: int
) -> bytes:
    """Serialize a record to a gzip member, with HTTP headers that declare ``content_length``."""
    kind, capture, original, digest, payload = record
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": _record_id(*capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(capture.url),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original, digest, date),
            "WARC-Refers-To-Target-URI": target_uri(original.url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    return _build_gzip_member(headers, HTTP_HEAD % content_length + payload, level)


def parse_member(member: bytes) -> Record:
    """Parse a gzip member into a record, verifying its checksum, length and any SHA-1 digest.

    This is the inverse of ``build_capture_member``.
    """
    data = _inflate(decompressor := zlib.decompressobj(GZIP_WBITS), member)
    if not decompressor.eof or not data.endswith(BLANK_LINE):
        raise CorruptArchiveError("a record is cut short")
    headers, block_start = _parse_headers(data, len(data))
    record = _record_from_headers(headers)
    http_head = b""
    raw_body = data[block_start : -len(BLANK_LINE)]
    if record.original:
        return record
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, raw_body = raw_body.partition(BLANK_LINE)
    payload = (
        _decode_chunked_body(raw_body)
        if CHUNKED_ENCODING_PATTERN.search(http_head)
        else raw_body
    )
    # Crawlers differ on whether the digest includes the chunk framing, so accept either.
    if SHA1_DIGEST_PATTERN.fullmatch(record.digest) and "warc-truncated" not in headers:
        if record.digest not in map(digest_of, (payload, raw_body)):
            raise CorruptArchiveError("a payload does not match its digest")
    return record._replace(payload=payload)


def scan_members(file: BinaryIO) -> Iterator[tuple[Record, int, int]]:
    """Yield the record (without payload), offset and length of each response and revisit."""
    for headers, _, offset, length in _scan(file):
        yield _record_from_headers(headers), offset, length


def scan_links(file: BinaryIO) -> Iterator[tuple[str, str]]:
    """Yield the URL and absolute target of each redirect and canonical link in the HTTP headers."""
    for headers, block, _, _ in _scan(file):
        url = _record_from_headers(headers).capture.url
        if url and block.startswith(b"HTTP/"):
            for target in _extract_header_targets(
                block.partition(BLANK_LINE)[0].decode(errors="replace")
            ):
                with suppress(ValueError):
                    yield url, target_uri(urljoin(url, target.strip()))


def _extract_header_targets(http_head: str) -> Iterator[str]:
    for name, value in HEADER_PATTERN.findall(http_head):
        if name.lower() == "location" and value and REDIRECT_PATTERN.match(http_head):
            yield value
        elif name.lower() == "link":
            yield from CANONICAL_LINK_PATTERN.findall(value)


def _scan(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytearray, int, int]]:
    """Yield the headers, content block prefix, offset and length of each response and revisit."""
    offset, pending = 0, b""
    while pending := pending or file.read(SCAN_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        start = offset
        head = bytearray()
        size = 0
        while not decompressor.eof:
            if not (compressed := pending or file.read(SCAN_BYTES)):
                raise CorruptArchiveError("a record is cut short")
            data = _inflate(decompressor, compressed)
            pending = decompressor.unused_data
            head += data[: MAX_HEAD_BYTES - len(head)]
            offset = offset + len(compressed) - len(pending)
            size = size + len(data)
        headers, block_start = _parse_headers(head, size)
        if headers.get("warc-type") in ("response", "revisit"):
            yield headers, head[block_start:], start, offset - start


def _inflate(decompressor, compressed: bytes) -> bytes:
    try:
        return decompressor.decompress(compressed)
    except zlib.error as error:
        raise CorruptArchiveError(f"unreadable record: {error}") from error


def _parse_headers(
    data: bytes | bytearray, record_size: int
) -> tuple[dict[str, str], int]:
    """Return headers by lowercase name and the content block offset, validating ``record_size``."""
    block_start = data.find(BLANK_LINE) + len(BLANK_LINE)
    head = data[:block_start].decode(errors="replace")
    if head.startswith("WARC/1.0"):
        head = BRACKETED_TARGET_PATTERN.sub(r"\1\2", head)
    headers = {
        name.lower(): value.strip() for name, value in HEADER_PATTERN.findall(head)
    }
    content_length = headers.get("content-length", "")
    if not head.startswith("WARC/1.") or not content_length.isdecimal():
        raise CorruptArchiveError("a gzip member is no WARC record")
    if block_start + int(content_length) + len(BLANK_LINE) != record_size:
        raise CorruptArchiveError("a gzip member does not hold exactly one record")
    return headers, block_start


def _record_from_headers(headers: Mapping[str, str]) -> Record:
    """Build a record without a payload. A revisit's original URL defaults to its own target URI."""

    def parse_capture(prefix: str) -> Capture:
        page_id = headers.get(f"{prefix}-page-id")
        target = headers.get(f"{prefix}-target-uri") or headers.get(
            "warc-target-uri", NO_TARGET
        )
        return Capture(
            int(page_id) if page_id else None, None if target == NO_TARGET else target
        )

    kind = headers.get("warc-type", "")
    digest = headers.get("warc-payload-digest", "")
    original = parse_capture("warc-refers-to") if kind == "revisit" else None
    return Record(kind, parse_capture("warc"), original, digest, b"")


def _decode_chunked_body(raw_body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not chunked.

    Some crawlers store the decoded body but keep the ``Transfer-Encoding`` header.
    """
    chunks, offset = [], 0
    while size_match := CHUNK_SIZE_PATTERN.match(raw_body, offset):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(raw_body[size_match.end() : size_match.end() + chunk_size])
        offset = min(size_match.end() + chunk_size + 2, len(raw_body))
    return raw_body


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_gzip_member(
    headers: Mapping[str, object], block: bytes, level: int
) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(b"".join([head, block, b"\r\n\r\n"]), level, GZIP_WBITS)
