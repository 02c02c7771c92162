"""Byte-level BPE encoding and decoding with a given rank table.

Each task pre-tokenizes a block of texts into pieces and encodes each distinct piece once. Pieces
are bucketed by length into padded matrices of token ids. At each step, every row merges its
leftmost lowest-rank pair, looked up in a hash table, and finished rows are dropped from the matrix.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.llm.blocks import (
    BLOCK_BYTES,
    HASH_MULTIPLIER,
    map_texts,
    lengths_to_offsets,
)

# The pre-tokenization pattern used to train the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0, the version tiktoken uses for pre-tokenization.
NEWER_UNICODE_ALPHANUMERICS = (
    r"\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2"
    r"\uA7F1\uAB6C\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
# The leading range check rejects most characters much faster than the full character class would.
NEWER_UNICODE_ALPHANUMERIC_PATTERN = re.compile(
    rf"[^\x00-\u0557](?<=[{NEWER_UNICODE_ALPHANUMERICS}])"
)
UNICODE_NONCHARACTER = "\uffff"

# Exclusive upper bound on ranks. Limits the broadcast size and lets a pair pack into one integer.
MAX_TOKENS = 1 << 20
NO_TOKEN = MAX_TOKENS

# Matrix merging is O(n^2) for a piece of n bytes, so longer pieces are merged with a heap.
MATRIX_WIDTHS = (4, 6, 8, 12, 16, 32, 64, 128, 256, 512, 1024)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64 token and its rank (also its token id) per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` for each full ``text``, encoding every match of ``pattern`` separately.

    No special tokens are used. Null or empty text yields an empty array, and invalid UTF-8 is
    replaced with U+FFFD. Rows are encoded independently. An existing ``token_ids`` column is
    overwritten; other columns are preserved. ``pattern`` must have no capturing groups, and treats
    letters and numbers newer than Unicode 16.0 as unassigned.
    """
    encode = _make_encoder(docs.sparkSession, ranks, pattern)
    return docs.withColumn("token_ids", map_texts(encode, "text", "array<int>"))


def decode_tokens(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or unknown id. An existing
    ``decoded`` column is overwritten; other columns are preserved.
    """
    decode = _make_decoder(docs.sparkSession, ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                decode(batch.slice(start, 256)) for start in range(0, len(batch), 256)
            )

    return docs.withColumn(
        "decoded", F.arrow_udf(decode_batches, "binary")("token_ids")
    )


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens``, using one Python worker per task, not two."""
    encode = _make_encoder(docs.sparkSession, ranks, pattern)
    decode = _make_decoder(docs.sparkSession, ranks)

    def round_trip(texts: list[bytes]) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    result = map_texts(round_trip, "text", "ids array<int>, decoded binary")
    return docs.withColumns({"token_ids": result["ids"], "decoded": result["decoded"]})


def build_merge_table(ranks: Mapping[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build an open-addressing hash table mapping each mergeable token pair to its merged id."""
    merges = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    table_size = 1 << (4 * len(merges) + 1).bit_length()
    keys = np.full(table_size, -1, np.int64)
    merged_ids = np.full(table_size, NO_TOKEN, np.int32)
    pending, tokens = np.array(merges, np.int64).reshape(-1, 2).T
    slots = _hash_slots(pending, table_size)
    while len(pending):
        is_free = keys[slots] < 0
        keys[slots[is_free]] = pending[is_free]
        inserted = keys[slots] == pending
        merged_ids[slots[inserted]] = tokens[inserted]
        pending = pending[~inserted]
        tokens = tokens[~inserted]
        slots = (slots[~inserted] + 1) % table_size
    return keys, merged_ids


class BpeEncoder:
    """Encodes pre-tokenized pieces using ``ranks`` and the table from ``build_merge_table``."""

    def __init__(
        self, ranks: Mapping[bytes, int], keys: np.ndarray, merged_ids: np.ndarray
    ) -> None:
        self._ranks = ranks
        self._keys = keys
        self._merged = merged_ids
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def encode(self, pieces: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        vocab_ids = np.array(
            [self._ranks.get(piece, NO_TOKEN) for piece in pieces], np.int32
        )
        is_token = vocab_ids != NO_TOKEN
        buckets = np.where(is_token, -1, np.searchsorted(MATRIX_WIDTHS, lengths))

        # Each piece gets one output slot per byte. Its ids come first; the rest stay NO_TOKEN.
        offsets = lengths_to_offsets(lengths)
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        output_ids = np.full(len(byte_ids), NO_TOKEN, np.int32)
        output_ids[offsets[:-1][is_token]] = vocab_ids[is_token]
        for bucket, width in enumerate(MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            valid_mask = np.arange(width) < lengths[rows, None]
            positions = (offsets[rows, None] + np.arange(width))[valid_mask]
            matrix = np.full(valid_mask.shape, NO_TOKEN, np.int32)
            matrix[valid_mask] = byte_ids[positions]
            output_ids[positions] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            ids = self._merge_with_heap(pieces[row])
            output_ids[offsets[row] : offsets[row] + len(ids)] = ids

        is_filled = output_ids != NO_TOKEN
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_filled)[offsets], output_ids[is_filled]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        result = np.full_like(ids, NO_TOKEN)
        rows = np.arange(len(ids))
        # The rank of the pair that starts in each column.
        pair_ranks = np.full_like(ids, NO_TOKEN)
        pair_ranks[:, :-1] = self._look_up(ids[:, :-1], ids[:, 1:])
        while len(rows):
            merge_pos = pair_ranks.argmin(axis=1)
            merged_ids = pair_ranks[np.arange(len(rows)), merge_pos]
            can_merge = merged_ids != NO_TOKEN
            result[rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
            rows, ids, pair_ranks, merge_pos, merged_ids = (
                array[can_merge]
                for array in (rows, ids, pair_ranks, merge_pos, merged_ids)
            )

            row_indices = np.arange(len(rows))
            last_pos = ids.shape[1] - 1
            next_ids = np.where(
                merge_pos + 2 <= last_pos,
                ids[row_indices, np.minimum(merge_pos + 2, last_pos)],
                NO_TOKEN,
            )
            # At position 0 the write below wraps to the last column, which never starts a pair.
            prev_ids = np.where(
                merge_pos > 0, ids[row_indices, merge_pos - 1], NO_TOKEN
            )
            pair_ranks[row_indices, merge_pos - 1] = self._look_up(prev_ids, merged_ids)
            pair_ranks[row_indices, merge_pos] = self._look_up(merged_ids, next_ids)
            ids[row_indices, merge_pos] = merged_ids
            is_unshifted = np.arange(last_pos) <= merge_pos[:, None]
            ids = np.where(is_unshifted, ids[:, :-1], ids[:, 1:])
            pair_ranks = np.where(is_unshifted, pair_ranks[:, :-1], pair_ranks[:, 1:])
        return result

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        query_keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = _hash_slots(query_keys, len(self._keys))
        pending = np.arange(len(query_keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys >= 0) & (stored_keys != query_keys[pending])]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        """Apply the same merges as ``_merge_rows``, in the same order, in O(n log n) time."""
        size, ranks = len(piece), self._ranks
        # Linked list by token start: its end offset (0 if merged) and the previous token's start.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        pairs = (piece[pos : pos + 2] for pos in range(size - 1))
        heap = [
            (ranks[pair], pos, pos + 2)
            for pos, pair in enumerate(pairs)
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            if not ends[start] or ends[ends[start]] != end:
                continue
            ends[ends[start]] = 0
            ends[start], prev_starts[end] = end, start
            for pair_start, pair_end in ((prev_starts[start], end), (start, ends[end])):
                if 0 <= pair_start < pair_end and piece[pair_start:pair_end] in ranks:
                    heapq.heappush(
                        heap, (ranks[piece[pair_start:pair_end]], pair_start, pair_end)
                    )
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _make_encoder(
    spark: SparkSession, ranks: Mapping[bytes, int], pattern: str
) -> Callable[[list[bytes]], pa.ListArray]:
    _validate_ranks(ranks)
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("the split pattern must have no capturing group")
    broadcast_tables = spark.sparkContext.broadcast(
        (dict(ranks), *build_merge_table(ranks))
    )

    def encode(texts: list[bytes]) -> pa.ListArray:
        piece_to_index = defaultdict(itertools.count().__next__)
        pieces_per_text = (
            _pretokenize(text.decode(errors="replace"), splitter) for text in texts
        )
        piece_indices = [
            np.fromiter(map(piece_to_index.__getitem__, pieces), np.int32)
            for pieces in pieces_per_text
        ]
        encoded_pieces = BpeEncoder(*broadcast_tables.value).encode(
            [piece.encode() for piece in piece_to_index]
        )
        tokens = encoded_pieces.take(np.concatenate(piece_indices))
        offsets = tokens.offsets.take(
            lengths_to_offsets([len(row) for row in piece_indices])
        )
        return pa.ListArray.from_arrays(offsets, tokens.values)

    return encode


def _make_decoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[pa.ListArray], pa.Array]:
    _validate_ranks(ranks)
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    vocab = pa.array(
        [id_to_token.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )
    broadcast_vocab = spark.sparkContext.broadcast(vocab)

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = broadcast_vocab.value.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    return decode


def _pretokenize(text: str, splitter: regex.Pattern) -> Iterator[str] | list[str]:
    """Split text into pieces, lazily if long: a list is faster but tens of times the text size."""
    masked_text = (
        text
        if text.isascii()
        else NEWER_UNICODE_ALPHANUMERIC_PATTERN.sub(UNICODE_NONCHARACTER, text)
    )
    if len(text) <= BLOCK_BYTES and masked_text == text:
        return splitter.findall(text)
    return (
        text[match.start() : match.end()] for match in splitter.finditer(masked_text)
    )


def _hash_slots(keys: np.ndarray, table_size: int) -> np.ndarray:
    return (
        keys.astype(np.uint64) * HASH_MULTIPLIER >> (65 - table_size.bit_length())
    ).astype(np.int64)


def _validate_ranks(ranks: Mapping[bytes, int]) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    ids = set(ranks.values())
    if len(ids) < len(ranks) or min(ids) < 0 or max(ids) >= MAX_TOKENS:
        raise ValueError(f"ranks must be distinct, and from 0 to {MAX_TOKENS - 1}")
