"""Indicators and anomaly detection on intraday data, which may be heavily skewed to one symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barscope.jobs.detection import run_intraday_detection_job
from barscope.operators import estimates
from barscope.operators.ensemble import RULE_FLAGS, RULE_INPUTS, rule_votes
from barscope.operators.indicators import INDICATORS, RETURN, engineer_features, returns
from barscope.operators.series import INTRADAY
from barscope.plans.market import Market
from barscope.sources.tables import OHLCV
from barscope.storage.scratch import materialize

TICK_COLUMNS = ("tick_id", "symbol", "bar_time")


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 15 indicators for intraday bars that have a return."""
    features = engineer_features(Market(spark, data_dir).ticks(*OHLCV), INTRADAY)
    return features.select(*TICK_COLUMNS, "close", *INDICATORS)


def intraday_rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intraday bars flagged by at least two of the four rule-based detectors."""
    features = materialize(
        intraday_features(spark, data_dir).select(*TICK_COLUMNS, *RULE_INPUTS)
    )
    anomalies = rule_votes(features, INTRADAY).filter("is_anomaly")
    return anomalies.select(
        *TICK_COLUMNS, RETURN, *RULE_FLAGS, "anomaly_score", "severity"
    )


def intraday_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five detectors, write the anomalies and return every graded intraday bar."""
    market = Market(spark, data_dir)
    graded = run_intraday_detection_job(market.source, market.warehouse, market.run)
    grade_cols = (
        "rule_score",
        "forest_score",
        "flag_iforest",
        "anomaly_score",
        "severity",
    )
    return graded.select(*TICK_COLUMNS, *grade_cols)


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IQR fences for each intraday series and count the returns outside them."""
    intraday_returns = returns(Market(spark, data_dir).ticks("close"), INTRADAY)
    return estimates.estimate_iqr_fences(
        materialize(intraday_returns.select("symbol", RETURN))
    )
