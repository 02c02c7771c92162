"""Approximate statistics from mergeable sketches, trading precision for a single cheap pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.functions.dates import iso_month, utc_day
from barscope.functions.numeric import outside
from barscope.operators.bars import BAR_KEY, has_key
from barscope.operators.detectors import QUARTILES, with_fences
from barscope.operators.indicators import RETURN
from barscope.operators.joins import join_group_stats
from barscope.settings import Thresholds

# Approximate quantiles have a rank error of at most 1/5,000 of the row count.
QUANTILE_ACCURACY = 5000

# Distinct-count sketches retain 2^14 hashes: exact below that, and within about 0.8% above.
LOG_SKETCH_ENTRIES = 14

RETURN_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def estimate_ingest_summary(deliveries: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars, per month received and overall (``all``).

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the
    estimates. The monthly sketches are merged for the total.
    """
    key_hashes = {"symbols": F.xxhash64("symbol"), "bars": F.xxhash64(*BAR_KEY)}
    sketches = [
        F.theta_sketch_agg(col, LOG_SKETCH_ENTRIES).alias(name)
        for name, col in key_hashes.items()
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, LOG_SKETCH_ENTRIES)).alias(name)
        for name in key_hashes
    ]
    return _with_period_label(
        deliveries.filter(has_key())
        .groupBy(F.trunc(utc_day("received_at"), "month").alias("month"))
        .agg(F.count("*").alias("raw_rows"), *sketches)
        .rollup("month")
        .agg(F.sum("raw_rows").alias("raw_rows"), *estimates)
        .filter(F.col("raw_rows") > 0)
    )


def estimate_return_quantiles(returns: DataFrame) -> DataFrame:
    """Estimate quantiles of daily returns across all symbols, per month and overall (``all``)."""
    estimates = F.percentile_approx(
        RETURN, list(RETURN_QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_period = returns.withColumn("month", F.trunc("date", "month")).rollup("month")
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(RETURN_QUANTILES)
    ]
    return _with_period_label(
        by_period.agg(F.count("*").alias("n"), *quantiles).filter(F.col("n") > 0)
    )


def estimate_iqr_fences(
    returns: DataFrame, multiplier: float = Thresholds.iqr_multiplier
) -> DataFrame:
    """Estimate IQR fences per symbol, with an exact count of the returns outside them.

    ``returns`` is read twice, and should be cheap to scan.
    """
    estimates = F.percentile_approx(RETURN, list(QUARTILES.values()), QUANTILE_ACCURACY)
    quartiles = [estimates[index].alias(name) for index, name in enumerate(QUARTILES)]
    fences = with_fences(
        returns.groupBy("symbol").agg(F.count("*").alias("n"), *quartiles), multiplier
    )
    outlier_count = F.count_if(outside(RETURN, "lower_fence", "upper_fence")).alias(
        "outliers"
    )
    return (
        join_group_stats(returns, fences, ["symbol"])
        .groupBy(*fences.columns)
        .agg(outlier_count)
    )


def _with_period_label(rollup_df: DataFrame) -> DataFrame:
    period = F.coalesce(iso_month("month"), F.lit("all")).alias("period")
    return rollup_df.select(period, "*").drop("month")
