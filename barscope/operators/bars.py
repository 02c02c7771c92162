"""Clean and deduplicate deliveries into bar series, and resample bars to coarser intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.functions.dates import week_start, utc_hour
from barscope.functions.numeric import finite, percent_change
from barscope.operators.changes import prefix_key_with_hash, get_latest_per_key
from barscope.operators.joins import fits_broadcast, apply_bloom_filter
from barscope.operators.partitions import estimate_task_load, estimate_task_count
from barscope.operators.series import INTRADAY, WEEKLY
from barscope.settings import Run
from barscope.sources.tables import OHLCV, PRICES

BAR_KEY = ["symbol", "date"]

# For each symbol and date, the delivery that sorts last by these columns is the current version.
DELIVERY_ORDER = ["received_at", "bar_id"]

# Skew threshold: symbols with more deliveries are deduplicated before the shuffle by symbol.
BUSY_DELIVERIES = 20_000


def has_key() -> Column:
    return F.expr("symbol IS NOT NULL AND date IS NOT NULL")


def with_finite_prices(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {name: finite(name) for name in PRICES if name in bars.columns}
    )


def filter_usable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop daily deliveries with a null symbol or date, and replace non-finite prices with null."""
    return with_finite_prices(deliveries.filter(has_key()))


def get_current_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per symbol and date. It replaces the whole bar, nulls included."""
    return get_latest_per_key(
        filter_usable_deliveries(deliveries),
        prefix_key_with_hash(BAR_KEY),
        DELIVERY_ORDER,
    )


def estimate_series_tasks(deliveries: DataFrame) -> int | None:
    """Estimate the partition count for large inputs, or return None to let Spark choose."""
    return (
        estimate_task_count(deliveries) if estimate_task_load(deliveries) > 1 else None
    )


def get_current_series(
    deliveries: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the same rows as ``get_current_bars``, optimised for downstream per-symbol work.

    For large inputs it pays to count deliveries per symbol first, so that only skewed symbols need
    a shuffle by bar key. The rest are deduplicated as part of the shuffle and sort by symbol.
    Callers that rely on that partitioning can set ``num_partitions`` explicitly.
    """
    num_partitions = num_partitions or estimate_series_tasks(deliveries)
    if not num_partitions:
        return get_current_bars(deliveries)
    counts = deliveries.filter(has_key()).groupBy("symbol").count()
    skewed_symbols = F.broadcast(
        counts.filter(F.col("count") > BUSY_DELIVERIES).select("symbol")
    )
    skewed_bars = get_current_bars(
        deliveries.join(skewed_symbols, "symbol", "left_semi")
    )
    other_deliveries = filter_usable_deliveries(
        deliveries.join(skewed_symbols, "symbol", "left_anti")
    )
    series = other_deliveries.unionByName(skewed_bars).repartition(
        num_partitions, "symbol"
    )
    return get_latest_per_key(series, BAR_KEY, DELIVERY_ORDER).select(
        *deliveries.columns
    )


def deduplicate_ticks(deliveries: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return distinct intraday bars that have a symbol and time, with the given ``value_columns``.

    Intraday bars may be redelivered but are never corrected, so rows with the same ``tick_id``
    are identical.
    """
    valid_ticks = deliveries.filter("symbol IS NOT NULL AND bar_time IS NOT NULL")
    return with_finite_prices(
        valid_ticks.select("tick_id", "symbol", "bar_time", *value_columns)
    ).distinct()


def filter_between_dates(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Keep the bars dated from ``start`` to ``end``, inclusive."""
    return bars.filter(F.col("date").between(start, end))


def filter_by_watchlist(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep the rows whose symbol is on the watchlist, and add their ``company``.

    The watchlist grows with the market, so there is no broadcast hint: Spark broadcasts it only
    while it is small. Apply this after deduplication, so that a shuffle join has no skewed symbols
    and downstream windows can reuse its partitioning.
    """
    return _fill_missing_company(bars.join(watchlist, "symbol"))


def with_company(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add ``company`` to every row, whether or not its symbol is on the watchlist."""
    return _fill_missing_company(bars.join(watchlist, "symbol", "left"))


def filter_by_arrival_cutoff(deliveries: DataFrame, run: Run) -> DataFrame:
    """Keep the daily deliveries received before the run's cutoff, if it has one."""
    if run.received_before is None:
        return deliveries
    return deliveries.filter(F.col("received_at") < run.received_before)


def filter_run_deliveries(deliveries: DataFrame, run: Run) -> DataFrame:
    """Keep the deliveries received before the run's cutoff and dated within its date range."""
    return filter_between_dates(
        filter_by_arrival_cutoff(deliveries, run), run.start, run.last_day
    )


def get_run_bars(
    deliveries: DataFrame,
    watchlist: DataFrame,
    run: Run,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the current bars of the watchlist symbols, from which a run computes its indicators.

    If the watchlist can be broadcast, a semi join drops other symbols before the first shuffle.
    Otherwise, for large inputs, a Bloom filter drops nearly all of them.
    """
    run_deliveries = filter_run_deliveries(deliveries, run)
    if fits_broadcast(watchlist):
        run_deliveries = run_deliveries.join(
            F.broadcast(watchlist.select("symbol")), "symbol", "left_semi"
        )
    elif estimate_task_load(run_deliveries) > 1:
        run_deliveries = apply_bloom_filter(run_deliveries, watchlist, ["symbol"])
    return filter_by_watchlist(
        get_current_series(run_deliveries, num_partitions), watchlist
    ).select(*BAR_KEY, "company", *OHLCV)


def aggregate_weekly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate current daily bars into Monday-to-Sunday weeks, with the week-over-week return."""
    # The aggregation and the window share a single shuffle by symbol.
    weekly_bars = (
        bars.repartition("symbol")
        .groupBy("symbol", week_start("date").alias("week_start"))
        .agg(*_build_ohlcv_aggregates(F.col("date")))
    )
    previous_close = f"lag(close) OVER ({WEEKLY.window_sql})"
    return weekly_bars.withColumn("return_pct", percent_change("close", previous_close))


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate deduplicated intraday bars by UTC hour."""
    by_hour = ticks.groupBy("symbol", utc_hour("bar_time").alias("hour_start"))
    return by_hour.agg(*_build_ohlcv_aggregates(F.struct(*INTRADAY.order)))


def _fill_missing_company(bars: DataFrame) -> DataFrame:
    return bars.withColumn("company", F.coalesce("company", "symbol"))


def _build_ohlcv_aggregates(sort_key: Column) -> list[Column]:
    """Build the bar count and OHLCV aggregates. Nulls are ignored; volume overflow returns null."""
    return [
        F.count("*").alias("bars"),
        F.min_by("open", F.when(F.col("open").isNotNull(), sort_key)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), sort_key)).alias("close"),
        F.try_sum("volume").alias("volume"),
    ]
