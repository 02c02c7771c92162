"""Analyses of the four-rule ensemble: detection quality, stability and post-anomaly behavior."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barscope.operators import cross_market, evaluation, follow_up, splits, suspects
from barscope.plans.market import Market


def anomaly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detection results changed by deliveries since the previous run, and any new alerts."""
    market = Market(spark, data_dir)
    previous_votes = market.votes(market.run_on_earlier_deliveries)
    return follow_up.find_anomaly_revisions(previous_votes, market.votes())


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalies that occur close together in time into episodes."""
    return follow_up.find_anomaly_episodes(Market(spark, data_dir).votes())


def anomaly_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify anomalies by likely cause: bad or stale price, split, market or company event."""
    market = Market(spark, data_dir)
    effective_splits = splits.get_effective_splits(market.table("share_splits"))
    calendar = market.table("trading_calendar")
    return suspects.triage_anomalies(
        market.monitored_bars(), effective_splits, calendar
    )


def post_anomaly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns 1, 5 and 20 bars after an anomaly, by severity and direction."""
    return follow_up.compute_post_anomaly_returns(Market(spark, data_dir).votes())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: advancers, decliners, median return and anomalies."""
    return cross_market.compute_market_breadth(Market(spark, data_dir).votes())


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between detector flags."""
    return evaluation.detector_agreement(Market(spark, data_dir).votes())


def detector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall against known events for each detector and the ensemble."""
    market = Market(spark, data_dir)
    return evaluation.detector_recall(market.votes(), market.table("known_shocks"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies and alerts for 27 combinations of the three thresholds."""
    return evaluation.threshold_sweep(Market(spark, data_dir).market_data())


def band_basis_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare severities under price-based and default return-based Bollinger Bands."""
    return evaluation.compare_band_bases(Market(spark, data_dir).monitored_bars())


def split_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find z-score false positives and false negatives caused by stock splits."""
    market = Market(spark, data_dir)
    effective_splits = splits.get_effective_splits(market.table("share_splits"))
    return splits.find_split_false_alarms(market.bars(), effective_splits)
