"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop file system, so paths resolve the same way as in Spark.
"""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for code that does not use Spark's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the unescaped absolute path.

    The catalog would resolve a relative path against its warehouse directory.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in a folder that match a glob pattern. A missing folder counts as empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_empty_files(
    spark: SparkSession, folder: str, suffix: str
) -> list[tuple[str, int]]:
    """Recursively list non-hidden zero-byte files as (path, modification time in ms) pairs."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    empty_files = []
    for status in fs.listStatus(hadoop_path):
        is_dir = status.isDirectory()
        if not is_dir and status.getLen():
            continue
        path = status.getPath().toString()
        if path.rpartition("/")[2].startswith(("_", ".")):
            continue
        if is_dir:
            empty_files += list_empty_files(spark, path, suffix)
        elif path.endswith(suffix):
            empty_files.append((path, status.getModificationTime()))
    return empty_files


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class TemporaryFolder:
    """A uniquely named folder that is deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def release(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
