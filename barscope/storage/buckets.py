"""Bucketed Parquet storage, which avoids downstream shuffles on the bucket column.

Spark supports bucketing only through its catalog, so each folder is temporarily registered as an
external table. Dropping an external table leaves its data files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barscope.functions.numeric import quoted
from barscope.storage import files
from barscope.storage.parquet import create_parquet_writer

# Stores the bucket count. Parquet readers skip files whose names start with an underscore.
BUCKET_COUNT_FILE = "_buckets"


def can_bucket(spark: SparkSession, num_buckets: int | None) -> bool:
    """Check that the bucket count is supported and the session uses the in-memory catalog.

    Shared metastores are excluded because the application may not be allowed to modify them.
    """
    is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return is_in_memory and 1 < (num_buckets or 0) <= max_buckets


def write_bucketed(
    df: DataFrame,
    path: str,
    key_cols: list[str],
    num_buckets: int,
    encoding: Mapping[str, int] | None = None,
) -> None:
    """Write a new folder, bucketed by the first of ``key_cols`` and sorted by all of them.

    Input already partitioned by that column into ``num_buckets`` yields one file per bucket.
    """
    spark = df.sparkSession
    writer = (
        create_parquet_writer(df, encoding)
        .bucketBy(num_buckets, key_cols[0])
        .sortBy(*key_cols)
    )
    with _temporary_catalog_table(spark) as table_name:
        writer.saveAsTable(table_name, path=files.get_absolute_path(spark, path))
    files.write_text(spark, f"{path}/{BUCKET_COUNT_FILE}", str(num_buckets))


def read_bucketed(
    spark: SparkSession, path: str, schema: str, bucket_col: str
) -> DataFrame | None:
    """Read a folder bucketed by ``bucket_col``, or return None if a bucketed read is impossible."""
    count_file = f"{path}/{BUCKET_COUNT_FILE}"
    num_buckets = (
        int(files.read_text(spark, count_file))
        if files.exists(spark, count_file)
        else None
    )
    if not can_bucket(spark, num_buckets):
        return None
    bucket_spec = f"CLUSTERED BY ({quoted(bucket_col)}) INTO {num_buckets} BUCKETS"
    with _temporary_catalog_table(spark) as table_name:
        ddl = f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION :path"
        spark.sql(ddl, {"path": files.get_absolute_path(spark, path)})
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.barscope_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
