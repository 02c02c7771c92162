"""Spreadsheet-compatible CSV files, with a header row, that round-trip losslessly.

Quotes are doubled per RFC 4180, and leading and trailing whitespace is preserved. Empty strings
are written as ``""`` and nulls as empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null unless nullValue is set to something else, so use a Unicode noncharacter.
SENTINEL_CHAR = chr(0xFFFF)


def write_sheet(rows: DataFrame, path: str) -> None:
    rows.write.csv(path, **CSV_OPTIONS)


def read_sheet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV export. Without a schema, all columns are read as strings."""
    return spark.read.csv(
        path, schema, multiLine=True, nullValue=SENTINEL_CHAR, **CSV_OPTIONS
    )
