"""Views of the trading calendar. The calendar has one row per day, so every view is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.functions.dates import month_number


def aggregate_trading_days(calendar: DataFrame) -> DataFrame:
    """Return a single row with all trading days in the sorted array ``days``."""
    return calendar.filter("is_open").agg(
        F.sort_array(F.collect_set("date")).alias("days")
    )


def build_trading_sessions(calendar: DataFrame) -> DataFrame:
    """Return each trading day with its session index and the previous and next session dates."""
    indexed_days = aggregate_trading_days(calendar).select(
        "days", F.posexplode("days").alias("index", "date")
    )
    index = F.col("index")
    return indexed_days.select(
        "date",
        index.cast("bigint").alias("session"),
        F.get("days", index - 1).alias("previous_session"),
        F.get("days", index + 1).alias("next_session"),
    )


def get_month_ends(calendar: DataFrame) -> DataFrame:
    """Return the last trading day of each month as ``as_of``, keyed by month number."""
    by_month = calendar.filter("is_open").groupBy(month_number("date").alias("month"))
    return by_month.agg(F.max("date").alias("as_of"))
