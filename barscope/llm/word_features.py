"""Hash the words and word prefixes of full texts into a sparse feature matrix."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from barscope.llm.blocks import (
    HASH_MULTIPLIER,
    batch_by_size,
    lengths_to_offsets,
    iter_text_chunks,
)

BITS = 22
BUCKETS = 1 << BITS

# Prefixes of these lengths approximate stems, so one example generalises to all forms of a word.
STEM_LENGTHS = (3, 4, 5, 6)

# Number of bytes hashed per batch, regardless of text length.
WINDOW = 1 << 16

# Polynomial hash weight for each character position in a word.
POWERS = np.cumprod(np.full(64, HASH_MULTIPLIER))


class FeatureCounts(NamedTuple):
    """Sparse counts per text and hash bucket, sorted by text, plus each text's word count."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    words: np.ndarray


def count_features(
    texts: Sequence[bytes], selected_buckets: np.ndarray | None = None
) -> FeatureCounts:
    """Count features in ``selected_buckets`` (default: all). A word is an alphanumeric run."""
    is_selected = np.full(BUCKETS, selected_buckets is None)
    if selected_buckets is not None:
        is_selected[selected_buckets] = True
    word_counts = np.zeros(len(texts), np.int64)
    partial_counts = [np.empty((2, 0), np.int64)]
    for batch in batch_by_size(_parts(texts), lambda item: len(item[1]), WINDOW):
        chunk_rows, chunks = zip(*batch)
        starts, word_indices, buckets = _hash_words(" " + "".join(chunks))
        chunk_indices = (
            np.searchsorted(
                lengths_to_offsets([len(chunk) for chunk in chunks]), starts
            )
            - 1
        )
        rows = np.array(chunk_rows)[chunk_indices]
        word_counts += np.bincount(rows, minlength=len(texts))
        mask = is_selected[buckets]
        keys = rows[word_indices[mask]] << BITS | buckets[mask]
        partial_counts.append(np.stack(np.unique(keys, return_counts=True)))
    keys, counts = np.hstack(partial_counts)
    keys, inverse = np.unique(keys, return_inverse=True)
    return FeatureCounts(
        keys >> BITS, keys & (BUCKETS - 1), np.bincount(inverse, counts), word_counts
    )


def _parts(texts: Sequence[bytes]) -> Iterator[tuple[int, str]]:
    """Yield ``(row, chunk)`` pairs, with each chunk lowercased and ending in a space.

    A word is split across chunks only if it is many kilobytes long.
    """
    for row, text in enumerate(texts):
        for raw_chunk in iter_text_chunks(text, WINDOW):
            for start in range(0, len(raw_chunk), 2 * WINDOW):
                chunk = raw_chunk[start : start + 2 * WINDOW].decode(errors="replace")
                yield row, f"{chunk.lower()} "


def _hash_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word offsets in a space-padded text, and each feature's word index and bucket."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    boundaries = (
        np.flatnonzero(np.diff(np.strings.isalnum(code_points.view("<U1")))) + 1
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.concatenate([[0], starts])
    positions = np.arange(len(code_points)) - np.repeat(
        offsets, np.diff(offsets, append=len(code_points))
    )
    prefix_sums = np.cumsum(code_points * POWERS[positions % len(POWERS)])

    word_indices = [
        np.arange(len(starts)),
        *(np.flatnonzero(lengths >= n) for n in STEM_LENGTHS),
    ]
    spans = zip(word_indices, [lengths, *STEM_LENGTHS])
    word_hashes, *stem_hashes = (
        prefix_sums[starts[idx] + span - 1] - prefix_sums[starts[idx] - 1]
        for idx, span in spans
    )
    hashes = np.concatenate([~word_hashes, *stem_hashes])
    buckets = (hashes ^ hashes >> 29) * HASH_MULTIPLIER >> (64 - BITS)
    return starts, np.concatenate(word_indices), buckets.view(np.int64)
