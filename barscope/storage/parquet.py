"""Parquet writers tuned for numeric tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    append: bool = False,
    encoding: Mapping[str, int] | None = None,
) -> None:
    """Write ``rows`` as Parquet. Fails if ``path`` already exists, unless ``append`` is set."""
    writer = create_parquet_writer(rows, encoding).mode("append" if append else "error")
    writer.parquet(path, partitionBy=list(partition_by) or None)


def create_parquet_writer(
    rows: DataFrame, encoding: Mapping[str, int] | None = None
) -> DataFrameWriter:
    """Create a Parquet writer with the default encoding and compression options.

    Dictionary encoding is disabled for doubles: computed values rarely repeat, so the writer would
    build each dictionary only to discard it. No ``_SUCCESS`` marker is written, since publishing
    is what commits a folder. Unlike the default codec, Zstandard also compresses similar but
    distinct values, and its fastest level gives most of that benefit. Writer options in
    ``encoding`` override these defaults.
    """
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    options = {f"parquet.enable.dictionary#{name}": False for name in double_cols}
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = False
    options |= {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
    options |= encoding or {}
    return rows.write.format("parquet").options(**options)


def build_dense_encoding_options(dictionary_cols: Sequence[str]) -> dict[str, int]:
    """Build options that trade some write time for better compression of prices and averages.

    Prices move in ticks, so ``dictionary_cols`` benefit from dictionary encoding; Parquet falls
    back when they do not. Their averages share byte sequences too short for the fastest Zstandard
    level to match, and pages limited by size rather than row count yield more such matches.
    """
    return {
        **{f"parquet.enable.dictionary#{name}": True for name in dictionary_cols},
        "parquet.compression.codec.zstd.level": 5,
        "parquet.page.row.count.limit": 1_000_000,
    }
