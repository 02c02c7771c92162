"""Estimate shuffle partition counts that keep task size stable as the input grows.

By default, Spark sizes tasks by compressed input size, up to a fixed partition count. That is too
coarse for steps that widen rows, such as indicators and forests, and causes their sorts to spill.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# Target bars per task, and their size in Parquet without and with indicator columns.
BARS_PER_TASK = 500_000
BAR_BYTES_PER_TASK = 8_000_000
WIDE_BYTES_PER_TASK = 50_000_000

# Split a full-size task into at most this many tasks to use otherwise idle cores.
MAX_DIVISION_FACTOR = 32

# Spark reports unknown sizes as values above this threshold.
UNKNOWN_BYTES = 2**56


def estimate_task_load(df: DataFrame, wide: bool = False) -> float:
    """Estimate input size in full-size tasks. Set ``wide`` for indicator or model inputs.

    Does not trigger a job. Falls back to the shuffle partition count if the size is unknown.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    if size_bytes >= UNKNOWN_BYTES:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return size_bytes / (WIDE_BYTES_PER_TASK if wide else BAR_BYTES_PER_TASK)


def count_tasks(spark: SparkSession, shares: float) -> int:
    """Return a task count that covers ``shares`` full-size tasks and keeps all cores busy."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(math.ceil(shares * MAX_DIVISION_FACTOR), math.ceil(shares / cores) * cores),
    )


def estimate_task_count(df: DataFrame, wide: bool = False) -> int:
    return count_tasks(df.sparkSession, estimate_task_load(df, wide))


def repartition_by_symbol(df: DataFrame, tasks: int | None) -> DataFrame:
    """Repartition by symbol into ``tasks`` partitions, or return ``df`` unchanged if unset."""
    return df.repartition(tasks, "symbol") if tasks else df
