"""Access to a job's raw input folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from barscope.sources.downloads import read_download_folder
from barscope.sources.tables import read_table


@dataclass(frozen=True)
class SourceFolder:
    """A folder of raw tables, each read on demand.

    If ``csv_folder`` is set, downloads come from its CSV files instead of ``quote_files``.
    ``stand_ins`` maps table names to DataFrames that override the stored tables.
    """

    spark: SparkSession
    path: str
    csv_folder: str | None = None
    stand_ins: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.stand_ins:
            return self.stand_ins[name]
        return read_table(self.spark, self.path, name)

    def downloads(self) -> DataFrame:
        if self.csv_folder:
            return read_download_folder(self.spark, self.csv_folder)
        return self.table("quote_files")
