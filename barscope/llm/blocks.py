"""Process Arrow data in Python in size-bounded blocks, regardless of the session's batch size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kept small because Python objects and NumPy temporaries take tens of times the input size.
BLOCK_BYTES = 2 << 20

WHITE_SPACE = re.compile(rb"\s")

# Odd multiplier for Fibonacci hashing (2**64 / golden ratio), which spreads nearby keys apart.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary").alias("utf8")


def map_texts(
    func: Callable[[list[bytes]], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to blocks of UTF-8 texts as an Arrow UDF, treating null as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in batch_by_size((value.as_py() for value in batch), len):
                yield func(block)

    return F.arrow_udf(process_batches, return_type)(utf8(text))


def batch_by_size(
    items: Iterable, size_func: Callable, limit: int = BLOCK_BYTES
) -> Iterator[list]:
    """Group consecutive items into lists, yielding each once its total size reaches ``limit``."""
    block, size = [], 0
    for item in items:
        block.append(item)
        size += size_func(item)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield record batch rows as tuples, converting 256 rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert row tuples to record batches; the inverse of ``iter_rows``."""

    def estimate_row_size(row: tuple) -> int:
        return sum(
            8 + len(value) if isinstance(value, (bytes, str)) else 8 for value in row
        )

    for block in batch_by_size(rows, estimate_row_size):
        yield pa.record_batch(list(map(list, zip(*block))), schema=schema)


def iter_text_chunks(text: bytes, chunk_size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Yield the full text in chunks, split at the first whitespace after ``chunk_size`` bytes."""
    start = 0
    while match := WHITE_SPACE.search(text, start + chunk_size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
