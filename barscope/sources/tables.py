"""Schemas for the raw input tables, and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
OHLCV_SCHEMA = "open double, high double, low double, close double, volume bigint"

SCHEMAS = {
    "daily_bars": f"bar_id bigint, symbol string, date date, {OHLCV_SCHEMA}, received_at timestamp",
    "intraday_bars": (
        f"tick_id bigint, symbol string, bar_time timestamp, {OHLCV_SCHEMA}, received_at timestamp"
    ),
    "backup_bars": f"line_id bigint, date string, {OHLCV_SCHEMA}, symbol string, company string",
    "quote_files": "file_id bigint, symbol string, fetched_at timestamp, body string",
    "watchlist": "symbol string, company string",
    "share_splits": "split_id bigint, symbol string, ex_date date, new_shares int, old_shares int",
    "known_shocks": "shock_id bigint, symbol string, date date, note string",
    "trading_calendar": "date date, is_open boolean, closed_for string",
    "job_runs": (
        "run_id bigint, run_at timestamp, status string, rows_processed bigint, "
        "anomalies_found bigint, duration_s double, notes string"
    ),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its declared schema."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or directory) with its declared schema.

    A missing table or column raises an error. Without this check, Spark would fill missing
    columns with nulls, and a job would go on to overwrite valid tables with empty ones.
    """
    path = f"{folder}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    actual_cols = {column.lower() for column in spark.read.parquet(path).columns}
    missing_cols = [column for column in df.columns if column not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{path} lacks the required columns {', '.join(missing_cols)}"
        )
    return df
