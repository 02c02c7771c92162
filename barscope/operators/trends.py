"""Trend events and month-end snapshots derived from daily indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.functions.dates import month_number
from barscope.operators.bars import BAR_KEY
from barscope.operators.calendar import get_month_ends
from barscope.operators.series import DAILY

# RSI zone thresholds. A bar within RSI_MARGIN of a threshold belongs to neither zone.
OVERBOUGHT_RSI = 70.0
OVERSOLD_RSI = 30.0
RSI_MARGIN = 1e-6


def with_segment_number(bars: DataFrame, is_segment_start: Column) -> DataFrame:
    """Number each symbol's consecutive segments, incrementing where the condition is true."""
    marked = bars.withColumn("_starts", is_segment_start)
    return marked.withColumn("stretch", F.count_if("_starts").over(DAILY.so_far)).drop(
        "_starts"
    )


def differs_from_previous(column: str) -> Column:
    """Return whether the column changed since the previous bar, using null-safe equality."""
    return ~F.col(column).eqNullSafe(F.lag(column).over(DAILY.window))


def find_trend_crossovers(indicators: DataFrame) -> DataFrame:
    """Return the bars where the trend signal changes, with each new trend's duration in bars.

    Bars without a 20-bar moving average have no valid signal and are skipped.
    """
    window, row_number = DAILY.window, F.col("_place")
    compared = indicators.filter(F.col("ma_20").isNotNull()).withColumns(
        {
            "_turns": F.col("trend_signal") != F.lag("trend_signal").over(window),
            "_place": F.row_number().over(window),
            "_end": F.count("*").over(DAILY.whole) + 1,
        }
    )
    bars_held = F.coalesce(F.lead(row_number).over(window), "_end") - row_number
    crossovers = compared.filter("_turns")
    return crossovers.select(
        *BAR_KEY, "trend_signal", "close", "ma_5", "ma_20", bars_held.alias("bars_held")
    )


def find_rsi_zone_episodes(
    indicators: DataFrame,
    overbought: float = OVERBOUGHT_RSI,
    oversold: float = OVERSOLD_RSI,
) -> DataFrame:
    """Group each symbol's consecutive overbought or oversold bars into episodes."""
    rsi = F.col("rsi_14")
    is_high = rsi > overbought + RSI_MARGIN
    is_low = rsi < oversold - RSI_MARGIN
    zones = indicators.withColumn(
        "zone", F.when(is_high, "overbought").when(is_low, "oversold")
    )
    extreme_rsi = F.when(F.col("zone") == "overbought", F.max(rsi)).otherwise(
        F.min(rsi)
    )
    return (
        with_segment_number(zones, differs_from_previous("zone"))
        .filter(F.col("zone").isNotNull())
        .groupBy("symbol", "stretch", "zone")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            extreme_rsi.alias("extreme_rsi"),
        )
        .select("symbol", "start_date", "end_date", "zone", "bars", "extreme_rsi")
    )


def build_month_end_snapshots(market_data: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each symbol's latest row at every month-end session, with ``as_of`` and ``age_days``.

    A row is valid until the symbol's next row. Exploding that interval into months turns the as-of
    join into an equi-join, in which most rows match a single month.
    """
    month_ends = get_month_ends(calendar)
    month = month_number("date")
    day = F.col("date")
    valid_until = F.col("_until")
    bounds = month_ends.agg(
        F.struct(F.min("month").alias("first"), F.max("month").alias("last"))
    )
    intervals = market_data.withColumn("_until", F.lead("date").over(DAILY.window))
    first = F.greatest(month, "_calendar.first")
    last = F.least(month_number(valid_until), "_calendar.last")
    return (
        intervals.withColumn("_calendar", bounds.scalar())
        .withColumn("month", F.explode(F.when(first <= last, F.sequence(first, last))))
        .join(F.broadcast(month_ends), "month")
        .filter(
            (day <= F.col("as_of"))
            & (valid_until.isNull() | (F.col("as_of") < valid_until))
        )
        .select(
            *market_data.columns, "as_of", F.datediff("as_of", day).alias("age_days")
        )
    )
