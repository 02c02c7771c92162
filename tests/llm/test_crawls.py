"""Tests for WARC files from third-party crawlers. Records are synthetic, based on the spec."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from barscope.llm.capture_index import ArchiveFolder, IndexReader, record_key
from barscope.llm.url_filter import classify_urls
from barscope.llm.url_rules import Rule
from barscope.llm.warc import extract_crawl_links, index_crawl
from barscope.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    digest_of,
    parse_member,
    scan_links,
    scan_members,
)
from tests.llm.corpora import create_df

PLAIN_HEADERS = b"HTTP/1.1 200 OK\r\n\r\n"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNKED_BODY = b"3\r\none\r\nA;note=1\r\n, and more\r\n0\r\n\r\n"


def build_warc_record(record_type: str, url: str, block: bytes, *headers: str) -> bytes:
    content_type = (
        "application/http;msgtype=response" if block.startswith(b"HTTP") else "text/dns"
    )
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Target-URI:  <{url}>",
        *headers,
    ]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def build_gzip_member(*record_args) -> bytes:
    return gzip.compress(build_warc_record(*record_args))


def digest(payload: bytes) -> str:
    return f"WARC-Payload-Digest: {digest_of(payload)}"


@pytest.mark.parametrize(
    "block, header, payload",
    [
        (PLAIN_HEADERS + b"a\r\n\r\nb", "WARC-IP-Address: 192.0.2.1", b"a\r\n\r\nb"),
        (
            PLAIN_HEADERS + b"a",
            f"WARC-Payload-Digest: md5:{hashlib.md5(b'a').hexdigest()}",
            b"a",
        ),
        (CHUNKED_HEADERS + CHUNKED_BODY, digest(b"one, and more"), b"one, and more"),
        (CHUNKED_HEADERS + CHUNKED_BODY, digest(CHUNKED_BODY), b"one, and more"),
        (
            CHUNKED_HEADERS + b"f" * 40 + b"\r\n",
            digest(b"f" * 40 + b"\r\n"),
            b"f" * 40 + b"\r\n",
        ),
        (PLAIN_HEADERS + b"on", digest(b"one") + "\r\nWARC-Truncated: length", b"on"),
        (
            b"a.org. IN A 192.0.2.1",
            "WARC-IP-Address: 192.0.2.53",
            b"a.org. IN A 192.0.2.1",
        ),
    ],
)
def test_payload_is_body_without_transfer_encoding(block, header, payload):
    record = parse_member(build_gzip_member("response", "http://a.org/", block, header))
    assert (record.capture, record.payload) == (Capture(None, "http://a.org/"), payload)


def test_scan_finds_byte_ranges_for_records_of_any_size():
    payloads = [b"", random.Random(1).randbytes(100_000), bytes(9_000_000), b"last"]
    members = [
        build_gzip_member("response", "http://a.org/", PLAIN_HEADERS + payload)
        for payload in payloads
    ]
    warc_bytes = build_gzip_member("request", "http://a.org/", b"GET /").join(members)
    byte_ranges = [
        (offset, length) for _, offset, length in scan_members(io.BytesIO(warc_bytes))
    ]
    assert [
        warc_bytes[offset : offset + length] for offset, length in byte_ranges
    ] == members


def test_rejects_files_that_do_not_support_range_reads():
    record = build_warc_record("response", "http://a.org/", PLAIN_HEADERS)
    # Deliberately invalid: truncated, gzipped as a single member, uncompressed, and not WARC.
    invalid_files = [
        gzip.compress(record)[:-5],
        gzip.compress(record * 2),
        record,
        gzip.compress(b"text"),
    ]
    for data in invalid_files:
        with pytest.raises(CorruptArchiveError):
            list(scan_members(io.BytesIO(data)))


def test_indexes_crawl_in_place_and_resolves_revisits_by_direct_lookup(spark, tmp_path):
    news_url = "http://www.a.org/news"
    versions = [b"version %d" % n for n in range(200)]
    refers_to_header = f"WARC-Refers-To-Target-URI: {news_url}"
    members_by_file = {
        "first é.warc.gz": [
            build_gzip_member("response", news_url, PLAIN_HEADERS + v, digest(v))
            for v in versions
        ],
        "later/second.warc.gz": [
            build_gzip_member("request", news_url, b"GET /news"),
            build_gzip_member("revisit", news_url, PLAIN_HEADERS, digest(versions[7])),
            build_gzip_member(
                "revisit",
                "http://b.org/copy",
                PLAIN_HEADERS,
                digest(versions[9]),
                refers_to_header,
            ),
            build_gzip_member(
                "revisit",
                "http://b.org/old",
                PLAIN_HEADERS,
                digest(b"of an earlier crawl"),
            ),
        ],
        "later/empty.warc.gz": [],
        "later/crawl.log": [b"no archive"],
    }
    crawl_dir = tmp_path / "a crawl"
    index_dir = tmp_path / "index"
    (crawl_dir / "later").mkdir(parents=True)
    for name, members in members_by_file.items():
        (crawl_dir / name).write_bytes(b"".join(members))

    archive = index_crawl(spark, str(crawl_dir), str(index_dir), block_lines=4)
    rows = archive.domains(create_df(spark, [("org",)], "domain string")).collect()
    assert Counter((row.url, row.record_type, row.payload) for row in rows) == Counter(
        [
            *((news_url, "response", version) for version in versions),
            (news_url, "revisit", versions[7]),
            ("http://b.org/copy", "revisit", versions[9]),
            ("http://b.org/old", "revisit", None),
        ]
    )
    shards = sorted(
        tuple(row.values()) for row in pq.read_table(index_dir / "shards").to_pylist()
    )
    index = IndexReader(ArchiveFolder(index_dir.as_uri()), shards)
    key = record_key(Capture(None, news_url), "response", digest_of(versions[7]))
    assert (
        len(
            [
                location
                for block in index.blocks_for(key)
                for location in index.places_in(key, *block)
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    "head, targets",
    [
        ("301 Moved\r\nlocation:  ../né?a=1 ", ["http://a.org/n%C3%A9?a=1"]),
        ("308\r\nLocation: //b.org/", ["http://b.org/"]),
        (
            '200 OK\r\nLink: </s>; rel=next, <c>; a=b; REL="x canonical"',
            ["http://a.org/d/c"],
        ),
        ('200 OK\r\nLink: </canonical>; rel="next"; title="canonical"', []),
        ("201 Created\r\nLocation: /new", []),
        ("302 Found\r\nLocation: http://[broken", []),
        ("302 Found\r\nLocation:", []),
        ("302 Found\r\n\r\nLocation: /in-the-body", []),
    ],
)
def test_extracts_links_from_http_headers(head, targets):
    warc_bytes = build_gzip_member(
        "response", "http://a.org/d/", f"HTTP/1.1 {head}\r\n\r\n".encode()
    )
    assert list(scan_links(io.BytesIO(warc_bytes))) == [
        ("http://a.org/d/", target) for target in targets
    ]


def test_block_rule_follows_redirects_across_crawl_files(spark, tmp_path):
    redirects = {
        "http://short.org/1": b"https://hop.org/",
        "https://hop.org/": b"//bad.net/x",
    }
    for i, (url, target) in enumerate(redirects.items()):
        response = build_gzip_member(
            "response", url, b"HTTP/1.1 302 Found\r\nLocation: %s\r\n\r\n" % target
        )
        (tmp_path / f"{i}.warc.gz").write_bytes(
            build_gzip_member("request", url, b"GET /") + response
        )
    pages = create_df(
        spark, [("http://short.org/1",), ("http://short.org/2",)], "url string"
    )
    classified = classify_urls(
        pages, [Rule("block", "bad.net")], extract_crawl_links(spark, str(tmp_path))
    )
    assert [row.blocked_alias for row in sorted(classified.collect())] == [
        "bad.net/x",
        None,
    ]


def test_empty_crawl_has_no_records(spark, tmp_path):
    assert extract_crawl_links(spark, str(tmp_path)).collect() == []
    assert (
        index_crawl(spark, str(tmp_path), str(tmp_path / "index")).pages().collect()
        == []
    )
