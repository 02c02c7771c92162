"""Derive bars, rejected lines and per-symbol download health from parsed CSV downloads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.operators.bars import BAR_KEY, filter_between_dates, filter_by_watchlist
from barscope.operators.changes import get_latest_per_key
from barscope.sources.downloads import BAD_FILE, BAD_LINE, OK, parse_downloads
from barscope.sources.tables import OHLCV

# Deduplication order for overlapping downloads: the line with the highest values is kept.
DOWNLOAD_ORDER = ["fetched_at", "file_id", "line_no"]


def downloaded_bars(
    lines: DataFrame, watchlist: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the latest bar per watchlist symbol and date, with its source download and line."""
    valid_lines = filter_between_dates(lines.filter(F.col("status") == OK), start, end)
    bars = filter_by_watchlist(
        get_latest_per_key(valid_lines, BAR_KEY, DOWNLOAD_ORDER), watchlist
    )
    return bars.select(*BAR_KEY, "company", *OHLCV, "adj_close", *DOWNLOAD_ORDER)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    rejected = lines.filter(F.col("status") != OK)
    return rejected.select(
        "file_id", "line_no", "symbol", "fetched_at", "status", "reason", "text"
    )


def summarize_download_health(downloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Summarize downloads per watchlist symbol, including whether the latest had a valid bar."""
    download_key = ["symbol", "fetched_at", "file_id"]
    statuses = {"bad_files": BAD_FILE, "ok_lines": OK, "bad_lines": BAD_LINE}
    # Add a placeholder row per download, since header-only files produce no parsed lines.
    lines = parse_downloads(downloads).unionByName(
        downloads.select(*download_key), allowMissingColumns=True
    )
    file_stats = lines.groupBy(*download_key).agg(
        *[
            F.count_if(F.col("status") == status).alias(name)
            for name, status in statuses.items()
        ],
        F.max("date").alias("last_date"),
    )
    download_state = F.when(F.col("ok_lines") > 0, "fetched").otherwise("unavailable")
    symbol_stats = file_stats.groupBy("symbol").agg(
        F.count("*").alias("files"),
        *[F.sum(name).alias(name) for name in statuses],
        F.max("last_date").alias("last_date"),
        F.max_by(download_state, F.struct("fetched_at", "file_id")).alias("state"),
    )
    summary = watchlist.select("symbol").join(symbol_stats, "symbol", "left")
    return summary.fillna({"state": "never", **dict.fromkeys(["files", *statuses], 0)})
