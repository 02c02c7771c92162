"""Append-only, versioned output folders backed by a commit log.

Spark's overwrite mode deletes the old files before writing new ones, so a failed run would destroy
the last successful output. Instead, each write goes to a new numbered subfolder and becomes visible
only once it is recorded in the commit log. Concurrent writers to a folder are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barscope.storage import files

# Subfolders use Hive-style partition names, so Spark exposes the version number as this column.
VERSION = "table_version"


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        # Each log entry is named after its version and lists the versions live at that commit.
        self._log = f"{path}/_log/published"

    def next_version(self) -> str:
        """Return the path for the next write. Paths left by failed writes are never reused."""
        return self._path_of(max([0, *self._numbers(), *self._published()]) + 1)

    def publish(self, version: str, base_versions: Sequence[str] = ()) -> None:
        """Commit a written version, as a full snapshot or as a delta over ``base_versions``."""
        live_numbers = [
            _parse_version_number(path) for path in (*base_versions, version)
        ]
        files.write_text(
            self.spark,
            f"{self._log}/{live_numbers[-1]:06d}",
            ",".join(map(str, live_numbers)),
        )

    def live_versions(self) -> list[str]:
        """Return the paths of the latest published version and its base versions, oldest first."""
        if not (published := self._published()):
            return []
        log_entry = files.read_text(self.spark, f"{self._log}/{published[-1]:06d}")
        return [self._path_of(int(number)) for number in log_entry.split(",")]

    def live_numbers(self) -> DataFrame:
        """Return one row with the live version numbers in a ``live`` array, updated on refresh."""
        log_df = self.spark.read.text(self._log)
        versions_df = log_df.selectExpr("cast(split(value, ',') AS array<int>) AS live")
        return versions_df.selectExpr("max_by(live, array_max(live)) AS live")

    def published_versions(self) -> list[str]:
        return [self._path_of(number) for number in self._published()]

    def current_version(self) -> str | None:
        return next(reversed(self.published_versions()), None)

    def superseded_versions(self) -> list[str]:
        """Return the versions that new readers no longer use, for a retention policy to expire."""
        live_numbers = [
            _parse_version_number(version) for version in self.live_versions()
        ]
        older_numbers = [
            number
            for number in self._numbers()
            if number < max(live_numbers, default=0)
        ]
        return [
            self._path_of(number)
            for number in older_numbers
            if number not in live_numbers
        ]

    def _published(self) -> list[int]:
        return sorted(map(int, files.list_names(self.spark, self._log, "[0-9]*")))

    def _numbers(self) -> list[int]:
        return sorted(
            map(
                _parse_version_number,
                files.list_names(self.spark, self.path, f"{VERSION}=*"),
            )
        )

    def _path_of(self, number: int) -> str:
        return f"{self.path}/{VERSION}={number:06d}"


def _parse_version_number(version: str) -> int:
    return int(version.rpartition("=")[2])
