"""Data quality and completeness checks for daily feed deliveries."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.functions.dates import utc_day
from barscope.functions.numeric import finite
from barscope.operators.bars import BAR_KEY, has_key
from barscope.operators.calendar import aggregate_trading_days, build_trading_sessions
from barscope.operators.partitions import estimate_task_count
from barscope.operators.series import DAILY
from barscope.sources.tables import PRICES

VALID = "valid"


def validate_deliveries(deliveries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Deduplicate deliveries, adding a validation ``verdict`` and a count of ``copies``."""
    validated = with_validation_verdict(deliveries, calendar)
    return validated.groupBy(*validated.columns).agg(F.count("*").alias("copies"))


def with_validation_verdict(deliveries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a ``verdict`` column holding the first failed check, or ``valid``."""
    missing_checks = [finite(name).isNull() for name in PRICES] + [
        F.col("volume").isNull()
    ]
    low, high = F.col("low"), F.col("high")
    verdict = (
        F.when(~has_key(), "missing_key")
        .when(F.col("date") > utc_day("received_at"), "future_date")
        .when(~F.col("is_open").eqNullSafe(True), "closed_day")
        .when(reduce(operator.or_, missing_checks), "missing_value")
        .when((F.least(*PRICES) <= 0) | (F.col("volume") < 0), "bad_sign")
        .when(
            (F.least("open", "close") < low) | (F.greatest("open", "close") > high),
            "bad_range",
        )
        .otherwise(VALID)
    )
    # The calendar is safe to broadcast: it has one row per day regardless of market size.
    joined = deliveries.join(
        F.broadcast(calendar.select("date", "is_open")), "date", "left"
    )
    return joined.select(*deliveries.columns, verdict.alias("verdict"))


def ingest_summary(deliveries: DataFrame) -> DataFrame:
    """Return exact counts of rows, distinct deliveries, bars and symbols, plus the date range."""
    # Rows sharing a bar_id are duplicates, so each delivery has a single symbol and date. Each
    # aggregation can therefore roll up the previous one, avoiding an Expand for distinct counts.
    # Repartition first: groups are small, so map-side aggregation would only waste memory.
    repartitioned = deliveries.repartition(estimate_task_count(deliveries), *BAR_KEY)
    per_bar = repartitioned.groupBy(*BAR_KEY).agg(
        F.count("*").alias("raw_rows"), F.count_distinct("bar_id").alias("deliveries")
    )
    keyed_date = F.when(has_key(), F.col("date"))
    per_symbol = per_bar.groupBy("symbol").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("deliveries").alias("deliveries"),
        F.sum(F.when(~has_key(), F.col("raw_rows"))).alias("keyless_rows"),
        F.count(keyed_date).alias("bars"),
        F.min(keyed_date).alias("first_date"),
        F.max(keyed_date).alias("last_date"),
    )
    count_cols = ("raw_rows", "deliveries", "keyless_rows", "bars")
    return per_symbol.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols],
        F.count_if(F.col("bars") > 0).alias("symbols"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def check_watchlist_coverage(
    deliveries: DataFrame, watchlist: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Classify each symbol as ``current``, ``stale``, ``no_data`` or ``unlisted``."""
    coverage = (
        deliveries.filter(has_key() & (F.col("date") <= as_of))
        .groupBy("symbol")
        .agg(
            F.count_distinct("date").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn(
            "_due",
            aggregate_trading_days(calendar.filter(F.col("date") <= as_of)).scalar(),
        )
        .withColumn("_missed", F.filter("_due", lambda day: day > F.col("last_date")))
        .withColumn("sessions_behind", F.size("_missed").cast("bigint"))
    )
    state = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("days").isNull(), "no_data")
        .when(F.col("sessions_behind") > 0, "stale")
        .otherwise("current")
    )
    watchlist_symbols = watchlist.select("symbol", F.lit(True).alias("_listed"))
    return coverage.join(watchlist_symbols, "symbol", "full").select(
        "symbol",
        state.alias("state"),
        F.coalesce("days", F.lit(0)).alias("days"),
        "first_date",
        "last_date",
        "sessions_behind",
    )


def find_missing_sessions(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of trading sessions with no close, excluding leading and trailing gaps."""
    session_bars = bars.filter(F.col("close").isNotNull()).join(
        F.broadcast(build_trading_sessions(calendar)), "date"
    )
    gaps = session_bars.select(
        "symbol",
        F.lag("next_session").over(DAILY.window).alias("gap_start"),
        F.col("previous_session").alias("gap_end"),
        (F.col("session") - F.lag("session").over(DAILY.window) - 1).alias("sessions"),
    )
    return gaps.filter(F.col("sessions") > 0)


def compute_arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's UTC arrival date and delay in days (null if its key is missing)."""
    arrival_day = utc_day("received_at")
    delay = F.when(has_key(), F.datediff(arrival_day, "date"))
    return deliveries.select(
        arrival_day.alias("arrival_day"), "bar_id", delay.alias("delay_days")
    )


def summarize_feed_lateness(distinct_arrivals: DataFrame) -> DataFrame:
    delay = F.col("delay_days")
    return distinct_arrivals.groupBy("arrival_day").agg(
        F.count("*").alias("deliveries"),
        F.count_if(delay.isNull()).alias("keyless"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay == 0).alias("on_time"),
        F.count_if(delay > 0).alias("late"),
        F.max(delay).alias("max_delay_days"),
    )
