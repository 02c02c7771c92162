"""Formatting for chart labels and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barscope.functions.dates import iso_date

# The exchange suffix stripped from chart titles, and the format strings for scores and alerts.
HOME_EXCHANGE_SUFFIX = ".NS"
SCORE_FORMAT = "%d/5"
ALERT_FORMAT = "[%s] %s moved %s on %s. Anomaly score: %s — %s"


def display_symbol(symbol: str) -> Column:
    return F.replace(symbol, F.lit(HOME_EXCHANGE_SUFFIX), F.lit(""))


def signed_percent(value: str, places: int = 2) -> Column:
    """Format as ``+9.10%`` or ``-8.13%``. Zero and -0.0 get a plus sign; nulls are preserved."""
    without_negative_zero = F.try_add(value, F.lit(0.0))
    return F.when(
        F.isnotnull(value), F.format_string(f"%+.{places}f%%", without_negative_zero)
    )


def score_label(score_col: str) -> Column:
    return F.when(F.isnotnull(score_col), F.format_string(SCORE_FORMAT, score_col))


def alert_message() -> Column:
    """Format the alert message for a scored bar."""
    return F.format_string(
        ALERT_FORMAT,
        "severity",
        "symbol",
        signed_percent("daily_return_pct"),
        iso_date("date"),
        score_label("anomaly_score"),
        "anomaly_direction",
    )
