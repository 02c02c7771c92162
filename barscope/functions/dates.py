"""Date and timestamp helpers that take column names and use UTC in any session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def parse_iso_date(text: str) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if invalid. A plain cast is too lenient."""
    return F.when(F.rlike(text, F.lit(ISO_DATE_PATTERN)), F.col(text).try_cast("date"))


def is_in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate that supports pushdown, in one JVM call for any number of dates."""
    literals = ", ".join(f"DATE '{value}'" for value in sorted(dates))
    return F.expr(f"{date_col} IN ({literals or 'NULL'})")


def iso_date(date_col: str) -> Column:
    return F.col(date_col).cast("string")


def iso_month(date_col: str) -> Column:
    return F.substring_index(iso_date(date_col), "-", 2)


def epoch_seconds(date_col: str) -> Column:
    """Return the Unix timestamp of the start of the day, as quote service requests require."""
    return F.unix_date(date_col).cast("long") * SECONDS_PER_DAY


def utc_day(instant: str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: str) -> Column:
    hours = F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(hours * SECONDS_PER_HOUR)


def week_start(date_col: str) -> Column:
    return F.date_sub(date_col, F.weekday(date_col))


def month_number(date_col: str) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)
