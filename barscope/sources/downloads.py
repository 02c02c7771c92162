"""Parse landed CSV downloads into typed bars.

Each download has its own header, and columns may come in any order. Spark's CSV reader applies
one column order to all files and provides no line numbers, so parsing uses SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.functions.dates import parse_iso_date
from barscope.storage import files

# Maps each output column to its CSV header name. All but the last are required.
HEADER_NAMES = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "adj_close": "Adj Close",
}
REQUIRED_HEADERS = tuple(HEADER_NAMES.values())[:-1]

# Accepted CSV formats for null values, prices and volumes.
NULL_MARKERS = ("", "null")
PRICE_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
VOLUME_PATTERN = r"\A-?[0-9]+\z"

OK = "ok"
BAD_LINE = "bad_line"
BAD_FILE = "bad_file"

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_download_folder(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Recursively read ``<symbol>.csv`` files into the ``quote_files`` schema.

    The file modification time is used as the download time. A stream reads each path only once,
    so later downloads for a symbol must land in new subfolders. Streams also skip zero-byte
    files; use ``find_empty_downloads`` to list them.
    """
    reader = (spark.readStream if streaming else spark.read).schema(FILE_SCHEMA)
    files_df = reader.load(
        folder, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    downloads = _files_to_downloads(files_df)
    return (
        downloads if streaming else downloads.union(find_empty_downloads(spark, folder))
    )


def find_empty_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return a row with an empty body for each zero-byte file, which Spark lists but skips."""
    entries = files.list_empty_files(spark, folder, ".csv")
    files_df = spark.createDataFrame(entries, "path string, millis bigint").limit(
        len(entries)
    )
    mtime_expr = "timestamp_millis(millis) AS modificationTime"
    return _files_to_downloads(files_df.selectExpr("path", mtime_expr, "'' AS content"))


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse downloads into one row per non-empty data line, or one row per malformed file.

    ``status`` is ``ok``, ``bad_line`` or ``bad_file``. Only ``ok`` rows have a date and numeric
    values. Only rejected rows have a ``reason`` and the raw ``text``, which is the whole body for
    a bad file. Malformed content never raises an error.
    """
    numeric_cols = [name for name in HEADER_NAMES if name != "date"]
    raw_cols = {
        f"{name}_text": F.expr(f"get(fields, {name}_at)") for name in HEADER_NAMES
    }
    parsed_cols = {
        "date": parse_iso_date("date_text"),
        **{name: _parse_number(name) for name in numeric_cols},
    }
    invalid_conditions = [
        f"{name} IS NULL AND {name}_text NOT IN {NULL_MARKERS}" for name in numeric_cols
    ]
    reason_expr = f"""
        CASE WHEN file_fault IS NOT NULL THEN file_fault
             WHEN size(fields) != width THEN 'wrong number of fields'
             WHEN date IS NULL THEN 'unreadable date'
             WHEN {" OR ".join(invalid_conditions)} THEN 'unreadable number' END"""
    return (
        _extract_data_lines(_repartition_for_parsing(downloads))
        .withColumn("fields", F.split("text", ","))
        .withColumns(raw_cols)
        .withColumns(parsed_cols)
        .withColumn("reason", F.expr(reason_expr))
        .selectExpr(
            "file_id",
            "index + 1 AS line_no",
            "symbol",
            f"nvl2(file_fault, '{BAD_FILE}', nvl2(reason, '{BAD_LINE}', '{OK}')) AS status",
            *[f"if(reason IS NULL, {name}, NULL) AS {name}" for name in HEADER_NAMES],
            "fetched_at",
            "reason",
            "if(reason IS NULL, NULL, text) AS text",
        )
    )


def _files_to_downloads(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", r"([^/]*)\.csv\z", 1).alias("symbol"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )


def _repartition_for_parsing(downloads: DataFrame) -> DataFrame:
    """Repartition batch input with too few partitions, as parsing costs far more than a shuffle."""
    parallelism = downloads.sparkSession.sparkContext.defaultParallelism
    if downloads.isStreaming or downloads.rdd.getNumPartitions() >= parallelism:
        return downloads
    return downloads.repartition(parallelism, "file_id")


def _extract_data_lines(downloads: DataFrame) -> DataFrame:
    """Explode each file into data lines, with the column positions from its header."""
    file_error_expr = f"""
        CASE WHEN body IS NULL OR body = '' THEN 'empty file'
             WHEN size(array_except(array{REQUIRED_HEADERS}, header)) > 0 THEN 'header lacks a column'
             WHEN size(array_distinct(header)) < size(header) THEN 'header repeats a column' END"""
    position_exprs = [
        f"int(array_position(header, '{header_name}')) - 1 AS {name}_at"
        for name, header_name in HEADER_NAMES.items()
    ]
    return (
        downloads.withColumn("lines", F.split("body", r"\r?\n"))
        .selectExpr("*", "split(lines[0], ',') AS header")
        .selectExpr(
            "*",
            f"{file_error_expr} AS file_fault",
            "size(header) AS width",
            *position_exprs,
        )
        .selectExpr(
            "*",
            "posexplode(if(file_fault IS NULL, lines, array(body))) AS (index, text)",
        )
        .filter("file_fault IS NOT NULL OR (index > 0 AND text != '')")
    )


def _parse_number(name: str) -> Column:
    pattern, dtype = (
        (VOLUME_PATTERN, "bigint") if name == "volume" else (PRICE_PATTERN, "double")
    )
    return F.expr(
        f"if({name}_text RLIKE r'{pattern}', try_cast({name}_text AS {dtype}), NULL)"
    )
