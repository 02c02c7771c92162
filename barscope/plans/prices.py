"""Queries for adjustment, aggregation and trend analysis of daily price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barscope.operators import bars, estimates, indicators, trends
from barscope.operators.splits import adjust_for_splits, get_effective_splits
from barscope.plans.market import Market


def padded_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns with missing closes forward-filled."""
    return indicators.compute_padded_returns(Market(spark, data_dir).bars())


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust prices and volumes for stock splits, so a split does not appear as a price drop."""
    market = Market(spark, data_dir)
    return adjust_for_splits(
        market.bars(), get_effective_splits(market.table("share_splits"))
    )


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly bars with returns."""
    return bars.aggregate_weekly_bars(Market(spark, data_dir).bars())


def trend_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 5-bar and 20-bar moving averages, with each trend's duration."""
    return trends.find_trend_crossovers(Market(spark, data_dir).indicators())


def rsi_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a symbol was overbought or oversold."""
    return trends.find_rsi_zone_episodes(Market(spark, data_dir).indicators())


def month_end_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored symbol's latest indicators as of each month's last trading day."""
    market = Market(spark, data_dir)
    snapshots = trends.build_month_end_snapshots(
        market.market_data(), market.table("trading_calendar")
    )
    value_cols = ("close", "rsi_14", "volatility_20d", "volume_ratio", "trend_signal")
    return snapshots.select("symbol", "as_of", "date", "age_days", *value_cols)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide daily return quantiles, by month and overall."""
    return estimates.estimate_return_quantiles(Market(spark, data_dir).returns())
