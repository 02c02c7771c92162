from __future__ import annotations

import hashlib
import os
import unicodedata
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from barscope.llm import bpe, queries
from barscope.llm.bpe import BpeEncoder, decode_tokens, encode_texts, build_merge_table
from tests.llm.corpora import (
    create_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_ranks(name: str) -> dict[bytes, int]:
    return bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"]) / name)


def build_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    pattern = bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=40), max_size=8),
)
def test_matrix_and_heap_merges_match_tiktoken_for_any_ranks(tokens, pieces):
    ranks = BYTE_RANKS | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    pieces = [*pieces, *(piece * 1100 for piece in pieces[:1])]
    encoded = BpeEncoder(ranks, *build_merge_table(ranks)).encode(
        [piece.encode() for piece in pieces]
    )
    assert encoded.to_pylist() == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, pieces)
    )


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark, medium_tables):
    encoding = build_tiktoken_encoding(load_ranks(queries.RANK_FILE))
    expected = []
    for doc in read_parquet_rows(medium_tables, "documents"):
        ids = encoding.encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(text.encode())
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        expected.append(
            (doc["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert sorted(queries.token_digests(spark, medium_tables).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_round_trip(spark, name):
    assigned_chars = [
        chr(c)
        for c in range(0x20000)
        if unicodedata.category(chr(c)) not in ("Cn", "Cs")
    ]
    texts = [
        None,
        "",
        "it's  I'LL \n\n\t x \x1c\x85   y\0 ",
        "<|endoftext|> 👩‍👩‍👧 ½²٣ é",
        *["twice"] * 2,
        "a" * 1024 + " " * 1500 + "=" * 20_000,
        "a".join(assigned_chars),
        f"{generate_text(1, 1000)}\n" * 400,
    ]
    ranks = load_ranks(name)
    docs = with_conflicting_columns(create_df(spark, enumerate(texts)))
    rows = sorted(decode_tokens(encode_texts(docs, ranks), ranks).collect())
    expected = build_tiktoken_encoding(ranks).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert [row.token_ids for row in rows] == expected
    assert [(row.decoded.decode(), row.key) for row in rows] == [
        (t or "", "mine") for t in texts
    ]


def test_letter_and_number_splitting_matches_tiktoken_across_unicode_versions(spark):
    # These tokens form only if a character is in the same piece as the preceding letter or digit.
    pairs = [
        prefix + bytes([lead_byte])
        for prefix in (b"a", b"1")
        for lead_byte in range(0xC2, 0xF5)
    ]
    ranks = BYTE_RANKS | {pair: 256 + i for i, pair in enumerate(pairs)}
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    texts = [
        "".join(prefix + character for character in alphanumerics) for prefix in "a1"
    ]
    rows = sorted(encode_texts(create_df(spark, enumerate(texts)), ranks).collect())
    assert [row.token_ids for row in rows] == build_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


def test_invalid_token_lists_decode_to_null(spark):
    token_lists = [[104, 105], None, [], [104, None], [104, 256], [-1], [255]]
    df = decode_tokens(
        create_df(spark, enumerate(token_lists), "n int, token_ids array<int>"),
        BYTE_RANKS,
    )
    decoded = [row.decoded for row in sorted(df.collect())]
    assert decoded == [b"hi", None, b"", None, None, None, b"\xff"]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_tokens(
            encode_texts(create_df(spark, []), BYTE_RANKS), BYTE_RANKS
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 0}, BYTE_RANKS | {b"ab": 1 << 30}]
)
def test_rejects_invalid_ranks(spark, ranks):
    with pytest.raises(ValueError, match="rank"):
        encode_texts(create_df(spark, []), ranks)
