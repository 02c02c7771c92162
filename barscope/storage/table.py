"""A keyed Parquet table with atomic replace and merge operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barscope.functions.numeric import quoted
from barscope.operators.changes import (
    ACTION,
    DELETED,
    compute_changes,
    get_latest_per_key,
)
from barscope.operators.partitions import estimate_task_count
from barscope.storage import files
from barscope.storage.buckets import can_bucket, read_bucketed, write_bucketed
from barscope.storage.parquet import write_parquet
from barscope.storage.scratch import CountedRows, release_shuffle_files
from barscope.storage.versions import VERSION, VersionedFolder

# Maximum number of versions merged on read, which also caps the stored rows per key.
MAX_LIVE_VERSIONS = 16

# Writes of at least this many rows trigger immediate shuffle file cleanup.
LARGE_WRITE_ROWS = 1_000_000

Scope = Callable[[DataFrame], DataFrame]


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been written yet."""


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


class Table:
    """A merge-on-read table with one row per ``key``.

    A merge writes only the changed rows and reads deduplicate by key, so merge cost scales with
    the size of the change rather than the table. Reads keep the row with the highest
    ``precedence`` values, or the most recently merged row if no precedence is set.

    With a declared ``schema``, the table reads as empty until the first write. Otherwise the schema
    is inferred from the written data, and reading before then is an error. ``folders`` defines
    string partition columns derived from the key, which are visible only to a read's scope.
    ``encoding`` holds Parquet options for all of the table's files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *,
        schema: str | None = None,
        precedence: Sequence[str] = (),
        folders: Mapping[str, Column] | None = None,
        max_versions: int | None = None,
        encoding: Mapping[str, int] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.key = list(key)
        self.schema = schema
        self.precedence = list(precedence)
        self.folders = dict(folders or {})
        self.max_versions = max_versions
        self.encoding = encoding
        self._known_schemas: dict[str, str] = {}

    def exists(self) -> bool:
        return bool(self.folder.live_versions())

    def read(self, scope: Scope | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``scope`` filters on key columns before versions are deduplicated, so the rest of the
        table is never shuffled.
        """
        versions = self.folder.live_versions()
        if not versions:
            if self.schema is None:
                raise MissingTableError(
                    f"no table has been stored at {self.folder.path}"
                )
            return create_empty_df(self.spark, self.schema)
        return _drop_deleted_rows(self._latest(versions, scope))

    def read_bucketed(self) -> DataFrame | None:
        """Read the table bucketed by its first key column, avoiding shuffles on that column.

        Returns None unless it was last replaced with ``buckets`` and has had no merges since.
        """
        versions = self.folder.live_versions()
        if len(versions) != 1:
            return None
        schema = f"{self.schema or self._schema_of(versions[0])}, {ACTION} string"
        df = read_bucketed(
            self.spark, self._sole_folder(versions[0]), schema, self.key[0]
        )
        return None if df is None else _drop_deleted_rows(df)

    def follow(self) -> DataFrame:
        """Return a DataFrame for a view that ``REFRESH TABLE`` advances to the latest commit.

        Versions are resolved from the commit log at query time. A refresh lists the log first, so
        uncommitted versions are never visible. Only the applicable branch of the union reads data.
        """
        versions = self.folder.live_versions()
        if not versions:
            return self.read()
        log_df = self.folder.live_numbers()
        stored_df = self._scan([self.folder.path], self._stored_schema(versions[0]))

        def read_live_if(condition: str) -> DataFrame:
            versions_df = log_df.filter(condition).selectExpr(
                f"explode(live) AS {VERSION}"
            )
            return F.broadcast(versions_df).join(stored_df, VERSION)

        merged_df = get_latest_per_key(
            read_live_if("size(live) > 1"), self.key, [*self.precedence, VERSION]
        )
        latest_df = read_live_if("size(live) = 1").union(merged_df)
        return _drop_deleted_rows(latest_df.drop(VERSION, *self.folders))

    def replace(
        self, df: DataFrame, spread: bool = True, buckets: int | None = None
    ) -> int:
        """Replace the table's contents with ``df`` and return the row count.

        With ``spread=False``, all rows go to one partition folder, avoiding a shuffle and many
        files. Scopes must then not filter on partition columns until the table is replaced again.
        Also passing ``buckets`` buckets the data by the first key column for ``read_bucketed``.
        """
        if not spread and can_bucket(self.spark, buckets):
            version, row_count = self._write_bucketed(df, buckets)
        else:
            version, row_count = self._write(df, spread=spread)
        self.folder.publish(version)
        return row_count

    def merge(self, changes_df: DataFrame) -> DataFrame:
        """Upsert rows, apply deletes marked by ``action``, and return the written changes.

        Merges are idempotent, so an interrupted merge is safe to retry.
        Input keys must be unique unless the table has a ``precedence``.
        """
        versions = self.folder.live_versions()
        if self.precedence:
            version, row_count = self._write(self._standing(changes_df), gather=False)
        else:
            version, row_count = self._write(changes_df)
        if row_count or not versions:
            self._publish([*versions, version])
        return self._scan([version], changes_df.schema.toDDL())

    def sync(
        self, source_df: DataFrame, scope: Scope, tolerance: float = 0.0
    ) -> DataFrame:
        """Update the rows within ``scope`` to match ``source_df`` and return the changes."""
        target_df = (
            self.read(scope)
            if self.exists()
            else create_empty_df(self.spark, source_df.schema.toDDL())
        )
        return self.merge(compute_changes(target_df, source_df, self.key, tolerance))

    def overwrite(
        self,
        parts: Sequence[DataFrame],
        scope: Scope | None = None,
        tolerance: float = 0.0,
    ) -> DataFrame:
        """Bulk variant of ``sync`` that writes disjoint ``parts`` sequentially.

        Each task writes all its rows, changed or not. Only keys are shuffled, to detect deletions
        within ``scope``, and values are compared only if the returned changes are evaluated.
        """
        versions = self.folder.live_versions()
        schema = parts[0].schema.toDDL()
        before_df = (
            self.read(scope) if versions else create_empty_df(self.spark, schema)
        )
        version, _ = self._write(*parts, gather=False)
        after_df = self._scan([version], schema)
        if scope and versions:
            deleted_keys = before_df.select(*self.key).join(
                after_df, self.key, "left_anti"
            )
            delete_version, delete_count = self._write(
                deleted_keys.withColumn(ACTION, F.lit(DELETED))
            )
            self._publish(
                [*versions, version, delete_version]
                if delete_count
                else [*versions, version]
            )
        else:
            self._publish([version])
        return compute_changes(before_df, after_df, self.key, tolerance)

    def compact(self) -> None:
        """Compact all live versions into one, so that reads need no deduplication."""
        self.replace(self.read().repartitionByRange(*self.key))

    def _standing(self, df: DataFrame) -> DataFrame:
        """Keep the highest-precedence row per key, clustering by partition in the same shuffle."""
        if not self.folders:
            return get_latest_per_key(df, self.key, self.precedence)
        clustered_df = df.repartitionByRange(
            estimate_task_count(df), *self.folders.values(), *self.key
        )
        dedup_cols = [*self.folders, *self.key]
        return get_latest_per_key(
            clustered_df.withColumns(self.folders), dedup_cols, self.precedence
        )

    def _publish(self, versions: list[str]) -> None:
        self.folder.publish(versions[-1], versions[:-1])
        while len(versions) > (self.max_versions or MAX_LIVE_VERSIONS):
            self._fold_newest(versions)
            versions = self.folder.live_versions()

    def _fold_newest(self, versions: list[str]) -> None:
        """Compact the newest versions into one, skipping older versions that are much larger.

        This limits write amplification: a row is rewritten a few times, not every few merges.
        """
        sizes = [files.get_folder_size(self.spark, version) for version in versions]
        num_retained = len(versions) - 2
        while num_retained and sizes[num_retained - 1] <= 2 * sum(sizes[num_retained:]):
            num_retained -= 1
        if num_retained:
            version, _ = self._write(
                self._latest(versions[num_retained:]).repartitionByRange(*self.key)
            )
            self.folder.publish(version, versions[:num_retained])
        else:
            self.compact()

    def _latest(self, versions: Sequence[str], scope: Scope | None = None) -> DataFrame:
        stored_df = self._scan(versions, self._stored_schema(versions[0]))
        df = (
            scope(stored_df).selectExpr(*map(quoted, stored_df.columns))
            if scope
            else stored_df
        )
        if len(versions) > 1:
            df = get_latest_per_key(df, self.key, [*self.precedence, VERSION])
        return df.drop(VERSION, *self.folders)

    def _write(
        self, *parts: DataFrame, spread: bool = True, gather: bool = True
    ) -> tuple[str, int]:
        """Write an unpublished version and return its path and row count.

        With ``gather=False``, each task writes its own file to every partition it has rows for.
        """
        version = self.folder.next_version()
        row_counts = [
            self._write_part(df, version, spread, gather, append=index > 0)
            for index, df in enumerate(parts)
        ]
        self._known_schemas[version] = (
            parts[0].drop(ACTION, *self.folders).schema.toDDL()
        )
        return version, sum(row_counts)

    def _write_part(
        self, df: DataFrame, version: str, spread: bool, gather: bool, append: bool
    ) -> int:
        if spread and self.folders:
            has_partition_cols = self.folders.keys() <= set(df.columns)
            output_df = df if has_partition_cols else df.withColumns(self.folders)
            if gather:
                # Unlike a plain repartition, rebalancing splits skewed partitions.
                output_df = output_df.hint("rebalance", *self.folders)
            observed = CountedRows(
                output_df.sortWithinPartitions(*self.folders, *self.key)
            )
            write_parquet(
                observed.rows, version, list(self.folders), append, self.encoding
            )
        else:
            observed = CountedRows(df.sortWithinPartitions(*self.key))
            path = self._sole_folder(version)
            write_parquet(observed.rows, path, append=append, encoding=self.encoding)
        if observed.count >= LARGE_WRITE_ROWS:
            release_shuffle_files(self.spark)
        return observed.count

    def _write_bucketed(self, df: DataFrame, buckets: int) -> tuple[str, int]:
        version = self.folder.next_version()
        observed = CountedRows(df)
        schema = df.drop(ACTION).schema.toDDL()
        write_bucketed(
            observed.rows, self._sole_folder(version), self.key, buckets, self.encoding
        )
        if not observed.count:
            # An empty bucketed write produces no files for readers to infer the schema from.
            return self._write(create_empty_df(self.spark, schema), spread=False)
        if observed.count >= LARGE_WRITE_ROWS:
            release_shuffle_files(self.spark)
        self._known_schemas[version] = schema
        return version, observed.count

    def _sole_folder(self, version: str) -> str:
        """Return the data path for a version written without partitioning."""
        return version + "".join(f"/{name}=all" for name in self.folders)

    def _stored_schema(self, version: str) -> str:
        string_fields = [f"{name} string" for name in (ACTION, *self.folders)]
        return ", ".join(
            [self.schema or self._schema_of(version), *string_fields, f"{VERSION} int"]
        )

    def _schema_of(self, version: str) -> str:
        """Infer and cache a version's schema. Inference runs a job, and versions are immutable."""
        if version not in self._known_schemas:
            stored_df = self.spark.read.parquet(version)
            self._known_schemas[version] = stored_df.drop(
                ACTION, *self.folders
            ).schema.toDDL()
        return self._known_schemas[version]

    def _scan(self, versions: Sequence[str], schema: str) -> DataFrame:
        """Read versions, restoring the column order since Spark puts partition columns last."""
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*versions).selectExpr(
            *map(quoted, StructType.fromDDL(schema).names)
        )


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"{ACTION} IS DISTINCT FROM '{DELETED}'").drop(ACTION)
