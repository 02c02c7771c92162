"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs by at most one bit. They therefore match on a variant of that segment with one bit
masked out. Fingerprints are joined on their 64 variants, the candidate pairs are verified, and the
resulting edges are grouped into connected components.

A join bucket is the set of fingerprints that match under a bit mask. Fingerprints are deduplicated
before the join, and each bucket emits a spanning forest of its edges rather than all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.llm.blocks import batch_by_size, map_texts, iter_text_chunks
from barscope.llm.components import connected_components, label_components
from barscope.llm.groups import Groups
from barscope.llm.rows import repeat_rows, row_key
from barscope.storage.scratch import materialize

BITS = 64
HASH_SEED = 42

# Approximate limit on fingerprints verified together. Larger buckets are split with no recall loss.
BUCKET_SIZE = 1024

# Buckets up to this size are verified in one vectorized batch; larger ones individually.
SMALL_BUCKET = 16


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, preserving all columns."""
    return repeat_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance), F.col("kept")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Transitively cluster rows whose fingerprints are within Hamming distance ``max_distance``.

    For each row, returns ``doc_id``, the ``fingerprint`` of its ``text`` as a signed integer,
    ``component_id`` (the smallest id in its cluster), ``kept`` and ``row_key``. Other input columns
    are dropped. Exactly one row per cluster is kept, even if it has identical duplicates: the one
    with the smallest id, nulls last. Null and blank texts have fingerprint 0, and empty input
    produces an empty result.
    """
    hashed_docs = docs.select(
        row_key(docs), fingerprint("text", shingle_words).alias("fingerprint")
    )
    hashed_docs = materialize(
        hashed_docs.withColumn("serial", F.monotonically_increasing_id())
    )
    sort_key = F.struct(
        F.isnull("row_key.doc_id").alias("unnamed"), "row_key", "serial"
    )
    nodes = materialize(
        hashed_docs.groupBy(F.col("fingerprint").alias("node")).agg(
            F.count("*").alias("rows"), F.min(sort_key).alias("first")
        )
    )

    edges = find_near_duplicate_links(
        nodes.selectExpr("node AS fingerprint"), max_distance
    )
    duplicate_nodes = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .filter("component IS NOT NULL OR rows > 1")
        .withColumn("component", F.coalesce("component", "node"))
    )
    components = Groups(
        duplicate_nodes.groupBy(F.col("component").alias("key")).agg(
            F.count("*").alias("members"), F.min("first").alias("first")
        )
    )
    clustered_nodes = components.attach_to(duplicate_nodes, "component")
    representatives = Groups(
        clustered_nodes.selectExpr("node AS key", "rows AS members", "group.first")
    )
    return representatives.attach_to(hashed_docs, "fingerprint").selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "coalesce(group.first.row_key, row_key).doc_id AS component_id",
        "coalesce(group.first.serial = serial, true) AS kept",
        "row_key",
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the full text's SimHash: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts. A text shorter than ``shingle_words`` is one shingle, and a text with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        votes = np.zeros((len(texts), BITS), np.int64)
        for row, text in enumerate(texts):
            for hashes in _shingle_hashes(text, shingle_words):
                bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
                votes[row] += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
        return pa.array(np.packbits(votes > 0).view(np.int64))

    return map_texts(compute_fingerprints, text, "long")


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``a``-``b`` that give the same components as all near-duplicate pairs would.

    Edges connect distinct fingerprints. Skewed buckets are subdivided: with the bits assigned
    round-robin to ``max_distance + 1`` stripes, a near-duplicate pair must also match on one whole
    stripe. Buckets that are still too large are hash-partitioned into slices, and each pair of
    slices (a tile) is verified together in one task.
    """
    if not 0 <= max_distance < BITS // 2 or bucket_size < 2:
        raise ValueError(
            "max_distance must be from 0 to 31, and bucket_size at least 2"
        )
    segments = np.array_split(np.arange(BITS), max_distance // 2 + 1)
    variants = [
        [_mask(segment[segment != bit]) for bit in segment] for segment in segments
    ]
    stripes = [
        _mask(np.arange(offset, BITS, max_distance + 1))
        for offset in range(max_distance + 1)
    ]

    simhash = F.col("fingerprint")
    mask = F.col("mask")
    bucket_key = F.xxhash64(mask, simhash.bitwiseAND(mask))

    def explode_masks(df: DataFrame, masks: Column) -> DataFrame:
        return df.select(simhash, F.explode(masks).alias("mask"))

    # A variant covers two segment values, so its bucket is skewed only if one of them is frequent.
    frequent_segments = (
        fingerprints.select(simhash, F.posexplode(_long_array(map(_mask, segments))))
        .groupBy("pos", simhash.bitwiseAND(F.col("col")).alias("fingerprint"))
        .count()
        .filter(F.col("count") > bucket_size // 2)
        .withColumn(
            "mask", F.explode(F.get(F.array(*map(_long_array, variants)), "pos"))
        )
    )
    skewed = Groups(
        frequent_segments.groupBy(bucket_key.alias("key")).agg(
            F.sum("count").alias("members")
        )
    )
    entries = skewed.attach_to(
        explode_masks(fingerprints, _long_array(itertools.chain(*variants))), bucket_key
    )

    is_skewed = F.col("group").isNotNull()
    refined_masks = F.array(*(mask.bitwiseOR(stripe) for stripe in stripes))
    sizes = (
        explode_masks(entries.filter(is_skewed), refined_masks)
        .groupBy(bucket_key.alias("key"))
        .count()
    )
    skewed = Groups(sizes.filter(F.col("count") > bucket_size).toDF("key", "members"))
    entries = explode_masks(
        entries, F.when(is_skewed, refined_masks).otherwise(F.array(mask))
    )

    num_slices = F.ceil(F.col("group.members") / (bucket_size // 2))
    slice_id = F.pmod(F.xxhash64(simhash), num_slices)
    other_slices = F.array_remove(F.sequence(F.lit(0), num_slices - 1), slice_id)
    tiles = F.transform(
        other_slices,
        lambda other: F.least(slice_id, other) * num_slices
        + F.greatest(slice_id, other),
    )
    tile = F.explode(F.when(is_skewed, tiles).otherwise(_long_array([0]))).alias("tile")
    partition_key = F.xxhash64(bucket_key, "tile")
    return (
        skewed.attach_to(entries, bucket_key)
        .select(simhash, mask, tile)
        .repartition(partition_key)
        .select(partition_key.alias("place"), simhash)
        .sortWithinPartitions("place")
        .mapInArrow(
            lambda batches: _verify_candidates(batches, max_distance), "a long, b long"
        )
    )


def _mask(bits: np.ndarray) -> int:
    return int(np.bitwise_or.reduce(np.int64(1) << bits))


def _long_array(values) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    def hash_shingles(shingles) -> np.ndarray:
        joined = map(b" ".join, shingles)
        return np.fromiter(
            map(xxhash.xxh64_intdigest, joined, itertools.repeat(HASH_SEED)), "u8"
        )

    words, is_short = [], True
    for chunk in iter_text_chunks(text, 1 << 18):
        words += chunk.lower().split()
        if len(words) >= shingle_words:
            yield hash_shingles(
                zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield hash_shingles([words])


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges between near-duplicate fingerprints that share a ``place`` key.

    Input must be sorted by ``place``. A block's last group may be incomplete, so it is carried
    over to the next block.
    """
    keys = values = np.empty(0, np.int64)
    for block in batch_by_size(batches, lambda batch: batch.nbytes):
        keys = np.concatenate([keys, *(batch["place"].to_numpy() for batch in block)])
        values = np.concatenate(
            [values, *(batch["fingerprint"].to_numpy() for batch in block)]
        )
        last_group_start = np.searchsorted(keys, keys[-1])
        yield _spanning_links(
            keys[:last_group_start],
            values[:last_group_start].view(np.uint64),
            max_distance,
        )
        keys = keys[last_group_start:]
        values = values[last_group_start:]
    yield _spanning_links(keys, values.view(np.uint64), max_distance)


def _spanning_links(
    keys: np.ndarray, values: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    _, starts, sizes = np.unique(keys, return_index=True, return_counts=True)
    pairs = [np.empty((2, 0), np.uint64)]

    ends = np.repeat(starts + sizes, sizes)
    rows = np.flatnonzero(np.repeat(sizes <= SMALL_BUCKET, sizes))
    for offset in range(1, SMALL_BUCKET):
        rows = rows[rows + offset < ends[rows]]
        matches = rows[
            np.bitwise_count(values[rows] ^ values[rows + offset]) <= max_distance
        ]
        pairs.append(np.stack([values[matches], values[matches + offset]]))
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        members = values[start : start + size]
        roots = members[_label_bucket_components(members, max_distance)]
        pairs.append(np.stack([members, roots])[:, members != roots])

    nodes, node_indices = np.unique(
        np.hstack(pairs).ravel().view(np.int64), return_inverse=True
    )
    roots = nodes[label_components(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _label_bucket_components(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Label the connected components of one bucket.

    Each iteration merges along one edge per member, at least halving the number of components
    left to merge.
    """
    labels = np.arange(len(members))
    adjacency = np.bitwise_count(members[:, None] ^ members) <= max_distance
    while True:
        adjacency &= labels[:, None] != labels
        rows = np.flatnonzero(adjacency.any(axis=1))
        if not len(rows):
            return labels
        labels = label_components(
            len(labels), labels[rows], labels[adjacency[rows].argmax(axis=1)]
        )[labels]
