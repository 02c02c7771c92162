"""Compare bars against the whole market rather than their own symbol's history.

A trading session has one bar per symbol, so its quantiles are computed from counts instead of
collecting the session in a single task. Each operator first materializes the columns it reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.functions.numeric import TOLERANCE, ratio
from barscope.operators.bars import BAR_KEY
from barscope.operators.detectors import iqr_flags, zscore_flags
from barscope.operators.ensemble import is_alert
from barscope.operators.indicators import BULLISH, RETURN
from barscope.operators.quantiles import exact_quantiles
from barscope.operators.series import DAILY, MARKET, SESSION
from barscope.operators.statistics import with_aggregates, with_quantiles
from barscope.settings import Thresholds
from barscope.storage.scratch import materialize

MIN_RETURNS_FOR_BETA = 20


def find_marketwide_outliers(
    returns: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Find z-score or IQR outliers, treating all returns as a single population."""
    flagged = (
        materialize(returns.select(*BAR_KEY, RETURN))
        .transform(iqr_flags, RETURN, thresholds.iqr_multiplier, MARKET)
        .transform(zscore_flags, RETURN, thresholds.zscore, MARKET)
    )
    outliers = flagged.filter("flag_zscore OR flag_iqr")
    return outliers.select(*BAR_KEY, RETURN, "zscore", "flag_zscore", "flag_iqr")


def find_cross_section_outliers(
    returns: DataFrame, multiplier: float = Thresholds.iqr_multiplier
) -> DataFrame:
    """Find returns outside the IQR fences computed across all symbols for the same day."""
    flagged = iqr_flags(
        materialize(returns.select(*BAR_KEY, RETURN)), RETURN, multiplier, SESSION
    )
    return flagged.filter("flag_iqr").select(
        *BAR_KEY, RETURN, "lower_fence", "upper_fence", "peers"
    )


def find_market_adjusted_outliers(
    returns: DataFrame,
    threshold: float = Thresholds.zscore,
    min_returns: int = MIN_RETURNS_FOR_BETA,
) -> DataFrame:
    """Find returns that are outliers after adjusting for the market return.

    The market return is the daily median. Each symbol's returns are regressed on it, and a bar is
    kept if its absolute ``residual`` exceeds ``threshold`` standard deviations of the symbol's
    residuals.
    """
    materialized = materialize(returns.select(*BAR_KEY, RETURN))
    with_market_return = with_quantiles(
        materialized, RETURN, {"market_return": 0.5}, SESSION
    )
    moments = {
        "_returns": f"count({RETURN})",
        "_own_mean": f"avg({RETURN})",
        "_market_mean": "avg(market_return)",
        "_market_variance": "var_samp(market_return)",
        "_covariance": f"covar_samp({RETURN}, market_return)",
    }
    residual = F.expr(f"{RETURN} - _own_mean - beta * (market_return - _market_mean)")
    residuals = (
        with_aggregates(with_market_return, moments, DAILY)
        .filter(
            (F.col("_returns") >= min_returns)
            & (F.sqrt("_market_variance") >= TOLERANCE)
        )
        .withColumn("beta", ratio("_covariance", "_market_variance"))
        .withColumn("residual", residual)
    )
    # Residuals have zero mean, so the z-score is the residual divided by the standard deviation.
    outliers = zscore_flags(residuals, "residual", threshold).filter("flag_zscore")
    return outliers.select(*BAR_KEY, RETURN, "market_return", "beta", "residual")


def compute_market_breadth(graded: DataFrame) -> DataFrame:
    """Compute breadth per session, to distinguish market-wide shocks from single-symbol events."""
    bars = materialize(
        graded.select("date", RETURN, "trend_signal", "is_anomaly", "anomaly_score")
    )
    counts = bars.groupBy("date").agg(
        F.count("*").alias("symbols"),
        F.count_if(F.col(RETURN) > 0).alias("advancers"),
        F.count_if(F.col(RETURN) < 0).alias("decliners"),
        F.count_if(F.col("trend_signal") == BULLISH).alias("bullish"),
        F.count_if("is_anomaly").alias("anomalies"),
        F.count_if(is_alert()).alias("alerts"),
    )
    medians = exact_quantiles(bars, RETURN, ["date"], {"median_return": 0.5})
    return counts.join(medians, "date").select(
        "date",
        "symbols",
        "advancers",
        "decliners",
        "bullish",
        "median_return",
        "anomalies",
        "alerts",
        ratio("anomalies", "symbols").alias("anomaly_share"),
    )
