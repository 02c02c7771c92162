"""Exact deduplication using one Patricia trie per partition.

Texts are partitioned by length and hash. Each task inserts the full byte strings into a compressed
radix trie whose terminal nodes hold the canonical document ID and the row count. Duplicates are
pre-aggregated before the shuffle, so a very frequent text does not become a hot key.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barscope.llm.blocks import batches_of, batch_by_size, map_texts, iter_rows, utf8
from barscope.llm.groups import Groups
from barscope.llm.radix_trie import BYTES_PER_STRING, RadixTrie
from barscope.llm.rows import repeat_rows, row_key
from barscope.storage.scratch import materialize_with_metrics

ASCII_WHITE_SPACE = b" \t\n\v\f\r"
TRIE_BYTES = 96 << 20

# Batch size in bytes for map-side pre-aggregation of duplicates.
MERGE_BYTES = 32 << 20

# A text, the character count and ID of its canonical row, and its row count. Once the group is
# fully aggregated, ``settled`` is true and ``text`` holds the text's SHA-256 digest instead.
DUPLICATE_GROUP_SCHEMA = pa.schema(
    {
        "settled": pa.bool_(),
        "text": pa.binary(),
        "chars": pa.int64(),
        "doc_id": pa.int64(),
        "members": pa.int64(),
    }
)
DuplicateGroup = tuple[int, int | None, int]


def drop_exact_copies(docs: DataFrame, ignored: bytes = ASCII_WHITE_SPACE) -> DataFrame:
    """Deduplicate ``docs`` using ``find_exact_duplicates``, preserving all columns."""
    return repeat_rows(docs, find_exact_duplicates(docs, ignored), F.col("kept"))


def find_exact_duplicates(
    docs: DataFrame,
    ignored: bytes = ASCII_WHITE_SPACE,
    trie_bytes: int = TRIE_BYTES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Group rows whose ``text`` is identical after removing the ``ignored`` ASCII characters.

    Returns one row per input row, with only ``doc_id``, ``keep_id`` (the canonical row's ID),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and ``row_key``. The canonical
    row has the most characters, with ties broken by smallest ID, nulls last. Exactly one row per
    group is kept, even among identical rows. Null text is treated as empty, and empty input returns
    no rows.

    By default, ``num_partitions`` is estimated from the total text size. A trie that still exceeds
    ``trie_bytes`` spills subtrees to shared storage, and these are repartitioned for another pass.
    Neither setting affects the result.
    """

    def hash_texts(texts: list[bytes]) -> pa.Array:
        hashes = (hashlib.sha256(text.translate(None, ignored)) for text in texts)
        return pa.array([value.digest() for value in hashes], pa.binary())

    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars")
    sha256 = map_texts(hash_texts, "text", "binary").alias("sha256")
    hashed_docs = docs.select(
        row_key(docs), chars, sha256, _max_trie_bytes("text").alias("room")
    )
    hashed_docs, metrics = materialize_with_metrics(
        hashed_docs.withColumn("serial", F.monotonically_increasing_id()),
        room=F.sum("room"),
    )

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_partitions or max(
        parallelism, _estimate_partition_count(metrics["room"] or 0, trie_bytes)
    )
    texts = docs.select(utf8("text"), chars, F.col("doc_id").cast("long"))
    canonical_docs = _find_duplicate_groups(
        texts, ignored, trie_bytes, num_partitions
    ).select(
        F.struct(F.col("text").alias("sha256"), "chars", "doc_id").alias("claim"),
        "members",
    )
    # Rows with duplicate IDs can share the same join key, so break ties by taking the first row.
    candidates = hashed_docs.groupBy(
        F.struct("sha256", "chars", "row_key.doc_id").alias("claim")
    ).agg(F.min(F.struct("row_key", "serial"))["serial"].alias("serial"))
    groups = Groups(
        canonical_docs.join(candidates, "claim").selectExpr(
            "claim.sha256 AS key", "members", "claim.doc_id", "serial"
        )
    )
    return groups.attach_to(hashed_docs, "sha256").selectExpr(
        "row_key.doc_id",
        "if(group IS NULL, row_key.doc_id, group.doc_id) AS keep_id",
        "coalesce(group.members, 1) AS group_size",
        "coalesce(group.serial = serial, true) AS kept",
        "lower(hex(sha256)) AS text_sha256",
        "row_key",
    )


def _find_duplicate_groups(
    texts: DataFrame, ignored: bytes, trie_bytes: int, num_partitions: int
) -> DataFrame:
    """Return one fully aggregated group for each text that occurs more than once."""
    schema = from_arrow_schema(DUPLICATE_GROUP_SCHEMA)
    partition_keys = [F.length("text"), F.xxhash64("text")]

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(
            _preaggregate_duplicates(iter_rows(batches), ignored),
            DUPLICATE_GROUP_SCHEMA,
        )

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(
            _deduplicate_partition(iter_rows(batches), trie_bytes),
            DUPLICATE_GROUP_SCHEMA,
        )

    partitioned = texts.mapInArrow(preaggregate, schema).repartition(
        num_partitions, *partition_keys
    )
    spilled_bytes = F.sum(F.when(~F.col("settled"), _max_trie_bytes("text")))
    results = []
    while True:
        groups, metrics = materialize_with_metrics(
            partitioned.mapInArrow(deduplicate, schema), spilled=spilled_bytes
        )
        results.append(groups.where("settled"))
        if not metrics["spilled"]:
            return functools.reduce(lambda acc, df: acc.union(df), results)
        num_partitions = _estimate_partition_count(metrics["spilled"], trie_bytes)
        partitioned = groups.where("NOT settled").repartition(
            num_partitions, *partition_keys, F.lit(len(results))
        )


def _max_trie_bytes(text_col: str) -> Column:
    """Return an upper bound on the bytes a text occupies in a trie."""
    return (
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + BYTES_PER_STRING
    )


def _estimate_partition_count(total_bytes: int, trie_bytes: int) -> int:
    """Return the partition count at which each trie is half full on average."""
    return math.ceil(2 * total_bytes / trie_bytes)


def _preaggregate_duplicates(rows: Iterator[tuple], ignored: bytes) -> Iterator[tuple]:
    normalised = (
        (text.translate(None, ignored), chars, doc_id) for text, chars, doc_id in rows
    )
    for block in batch_by_size(
        normalised, lambda row: len(row[0]) + BYTES_PER_STRING, MERGE_BYTES
    ):
        groups: dict[bytes, DuplicateGroup] = {}
        for text, chars, doc_id in block:
            group = (chars, doc_id, 1)
            groups[text] = (
                _merge_groups(groups[text], group) if text in groups else group
            )
        yield from ((False, text, *group) for text, group in groups.items())


def _deduplicate_partition(rows: Iterator[tuple], trie_bytes: int) -> Iterator[tuple]:
    trie = RadixTrie(_merge_groups)
    for _, text, *group in rows:
        spilled = (
            trie.spill_down_to(trie_bytes)
            if trie.insert(text, group)
            else [(text, group)]
        )
        yield from ((False, text, *group) for text, group in spilled)
    for text, (chars, doc_id, group_size) in trie.items():
        if group_size > 1:
            yield True, hashlib.sha256(text).digest(), chars, doc_id, group_size


def _merge_groups(one: DuplicateGroup, other: DuplicateGroup) -> DuplicateGroup:
    chars, doc_id, _ = min(
        one, other, key=lambda group: (-group[0], group[1] is None, group[1])
    )
    return chars, doc_id, one[2] + other[2]
