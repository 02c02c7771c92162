"""Individual steps of the daily job, exposed as queries for debugging and reuse.

The indicators here cover every current bar, monitored or not, including the bars without a return
that ``market_data`` excludes. Each query computes only the windows its output columns need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.functions.dates import epoch_seconds, iso_date, parse_iso_date
from barscope.functions.labels import display_symbol, score_label, signed_percent
from barscope.operators import ensemble, indicators
from barscope.operators.alerts import build_alert_payloads, select_alert_bars
from barscope.operators.bars import (
    BAR_KEY,
    filter_between_dates,
    filter_by_watchlist,
    with_company,
)
from barscope.operators.indicators import RETURN
from barscope.plans.market import Market
from barscope.sources.tables import OHLCV
from barscope.storage.scratch import materialize


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current bars from the history start date through the run date."""
    run = Market(spark, data_dir).run
    return filter_between_dates(_load_bars(spark, data_dir), run.start, run.last_day)


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current bars for symbols on the watchlist."""
    watchlist = Market(spark, data_dir).table("watchlist")
    return filter_by_watchlist(_load_bars(spark, data_dir), watchlist).drop("company")


def company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the company name to all current bars, falling back to the symbol if unknown."""
    return with_company(
        _load_bars(spark, data_dir), Market(spark, data_dir).table("watchlist")
    )


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all current bars by symbol and date for export."""
    return _load_bars(spark, data_dir).orderBy(*BAR_KEY)


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change in close from the previous bar."""
    return _load_indicators(spark, data_dir, "close", RETURN)


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close log returns, which are additive over time."""
    return _load_indicators(spark, data_dir, "close", "log_return")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-, 20- and 50-bar moving averages of the close."""
    return _load_indicators(spark, data_dir, "close", "ma_5", "ma_20", "ma_50")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar sample standard deviation of percentage returns, not annualized."""
    return _load_indicators(spark, data_dir, RETURN, "volatility_20d")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at twice the volatility above and below the 20-bar moving average."""
    return _load_indicators(spark, data_dir, "ma_20", "bb_upper", "bb_lower")


def bollinger_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Band width relative to the 20-bar moving average."""
    return _load_indicators(spark, data_dir, "bb_width")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index from simple 14-bar averages; a flat series gives 0."""
    return _load_indicators(spark, data_dir, "close", "rsi_14")


def volume_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average of volume."""
    return _load_indicators(spark, data_dir, "volume", "volume_ma20")


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of volume to its 20-bar moving average, which includes the current bar."""
    return _load_indicators(spark, data_dir, "volume", "volume_ratio")


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-low range as a percentage of the close."""
    return _load_indicators(spark, data_dir, "high", "low", "daily_range_pct")


def opening_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change from the previous close to the open."""
    return _load_indicators(spark, data_dir, "open", "gap_pct")


def trend_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bars Bullish when the 5-bar average exceeds the 20-bar average, otherwise Bearish."""
    return _load_indicators(spark, data_dir, "ma_5", "ma_20", "trend_signal")


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 15 indicators for every symbol in the feed, keeping bars that have a return."""
    return indicators.engineer_features(_load_bars(spark, data_dir))


def anomaly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-rule ensemble's anomalies in the storage schema, with the run timestamp."""
    market = Market(spark, data_dir)
    return ensemble.build_anomaly_records(market.votes(), market.run.at)


def alert_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four-rule ensemble's alert payloads for downstream consumers."""
    market = Market(spark, data_dir)
    return build_alert_payloads(
        materialize(select_alert_bars(market.votes())), market.run.at
    )


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each graded bar's display labels for charts and listings."""
    votes = Market(spark, data_dir).votes()
    return votes.select(
        *BAR_KEY,
        display_symbol("symbol").alias("label"),
        signed_percent(RETURN).alias("return_label"),
        score_label("anomaly_score").alias("score_label"),
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, anomalies and alerts in a dry run of the four-rule ensemble, writing nothing."""
    votes = Market(spark, data_dir).votes()
    return votes.agg(
        F.count("*").alias("rows_processed"),
        F.count_if("is_anomaly").alias("anomalies_found"),
        F.count_if(ensemble.is_alert()).alias("alerts"),
    )


def date_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the backup feed's date strings to dates, ISO strings and epoch seconds."""
    lines = (
        Market(spark, data_dir)
        .table("backup_bars")
        .withColumn("day", parse_iso_date("date"))
    )
    return lines.select(
        "line_id",
        F.col("date").alias("written"),
        "day",
        iso_date("day").alias("iso_text"),
        epoch_seconds("day").alias("epoch_seconds"),
    )


def _load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Market(spark, data_dir).bars().select(*BAR_KEY, *OHLCV)


def _load_indicators(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Market(spark, data_dir).indicators().select(*BAR_KEY, *columns)
