"""Anomaly detection queries on daily bars: individual detectors, variants and ensembles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.operators import clipping, cross_market, detectors, ensemble
from barscope.operators.bars import BAR_KEY, aggregate_weekly_bars
from barscope.operators.indicators import (
    RETURN,
    engineer_features,
    with_indicators,
    with_volume_ratio,
)
from barscope.operators.series import WEEKLY
from barscope.plans.market import Market

GRADE_COLUMNS = ("anomaly_score", "is_anomaly", "severity", "anomaly_direction")


def zscore_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol z-scores of returns and flag absolute values above 2.5."""
    flagged = detectors.zscore_flags(Market(spark, data_dir).returns())
    return flagged.select(*BAR_KEY, RETURN, "zscore", "flag_zscore")


def iqr_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol IQR fences and flag returns outside them."""
    flagged = detectors.iqr_flags(Market(spark, data_dir).returns())
    return flagged.select(*BAR_KEY, RETURN, "lower_fence", "upper_fence", "flag_iqr")


def bollinger_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag closes outside Bollinger Bands based on return volatility, for bars with a return."""
    flagged = detectors.flag_band_breaches(
        engineer_features(Market(spark, data_dir).bars())
    )
    return flagged.select(*BAR_KEY, "close", "bb_upper", "bb_lower", "flag_bb")


def price_bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag closes outside conventional Bollinger Bands based on price standard deviation."""
    indicators = with_indicators(Market(spark, data_dir).bars(), band_basis="price")
    flagged = detectors.flag_band_breaches(indicators)
    return flagged.select(*BAR_KEY, "close", "ma_20", "bb_upper", "bb_lower", "flag_bb")


def volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag volumes above 2.5 times their 20-bar moving average."""
    flagged = detectors.volume_spike_flags(
        with_volume_ratio(Market(spark, data_dir).bars())
    )
    return flagged.select(
        *BAR_KEY, "volume", "volume_ma20", "volume_ratio", "flag_volume"
    )


def contamination_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bars by daily price range and flag the top 4% per symbol."""
    ranges = (
        Market(spark, data_dir)
        .indicators()
        .withColumnRenamed("daily_range_pct", "score")
    )
    scores = ranges.filter(F.col("score").isNotNull()).select(*BAR_KEY, "score")
    return detectors.apply_contamination_cutoff(scores, "score")


def rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every ``market_data`` bar with the four rule-based detectors."""
    base_cols = ("company", "close", RETURN, "volume_ratio")
    return (
        Market(spark, data_dir)
        .votes()
        .select(*BAR_KEY, *base_cols, *ensemble.RULE_FLAGS, *GRADE_COLUMNS)
    )


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every ``market_data`` bar with all five detectors."""
    graded = ensemble.detect_anomalies(Market(spark, data_dir).market_data(), keep=())
    return graded.select(*BAR_KEY, RETURN, *ensemble.ALL_FLAGS, *GRADE_COLUMNS)


def weekly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four-rule ensemble on weekly bars to find gradual moves that daily checks miss."""
    features = engineer_features(
        aggregate_weekly_bars(Market(spark, data_dir).monitored_bars()), WEEKLY
    )
    anomalies = ensemble.rule_votes(features, WEEKLY).filter("is_anomaly")
    base_cols = ("symbol", "week_start", "bars", "close", "return_pct", "volume_ratio")
    return anomalies.select(*base_cols, *ensemble.RULE_FLAGS, *GRADE_COLUMNS).drop(
        "is_anomaly"
    )


def point_in_time_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time z-score flags with flags computed over the full history."""
    flagged = detectors.compute_point_in_time_zscore(Market(spark, data_dir).returns())
    return flagged.select(*BAR_KEY, "history", "zscore", "flag_then", "flag_now")


def sigma_clipped_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find return outliers by iteratively recomputing z-scores without earlier outliers."""
    return clipping.find_sigma_clipped_outliers(Market(spark, data_dir).returns())


def marketwide_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find return outliers across all symbols and dates."""
    return cross_market.find_marketwide_outliers(Market(spark, data_dir).returns())


def cross_section_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find return outliers relative to all symbols on the same date."""
    return cross_market.find_cross_section_outliers(Market(spark, data_dir).returns())


def market_adjusted_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find return outliers after adjusting for the same day's market return."""
    return cross_market.find_market_adjusted_outliers(Market(spark, data_dir).returns())
