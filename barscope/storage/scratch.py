"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barscope.storage import files
from barscope.storage.parquet import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barscope-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, deleted when the scope or application exits."""
    folder = files.TemporaryFolder(
        spark, get_shared_folder(spark), f"barscope-{purpose}"
    )
    if scope := _SCOPE.get():
        scope.callback(folder.release)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch folders created within this context."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage like a checkpoint and enables column pruning on later reads. It also
    gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and compute the named aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger a driver GC so that Spark deletes unreferenced shuffle files.

    Spark detects them only on garbage collection, which may otherwise not run for 30 minutes.
    """
    spark._jvm.System.gc()


class CountedRows:
    """Observes a DataFrame's row count during a write, avoiding a second pass."""

    def __init__(self, df: DataFrame) -> None:
        self._observation = Observation()
        self.rows = df.observe(self._observation, F.count("*").alias("rows"))

    @property
    def count(self) -> int:
        """Row count, available only after ``rows`` has been written."""
        return self._observation.get["rows"]
