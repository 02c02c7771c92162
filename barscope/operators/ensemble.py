"""Voting ensemble: grade each bar by the number of detectors that flag it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.functions.numeric import exceeds, quoted
from barscope.learning.forests import add_forest_flags
from barscope.operators import detectors
from barscope.operators.indicators import RETURN
from barscope.operators.series import DAILY, Series
from barscope.settings import ForestSettings, Thresholds

RULE_FLAGS = ("flag_zscore", "flag_iqr", "flag_bb", "flag_volume")
ALL_FLAGS = ("flag_zscore", "flag_iqr", "flag_iforest", "flag_bb", "flag_volume")
RULE_INPUTS = ("close", RETURN, "bb_lower", "bb_upper", "volume_ratio")

# Severity labels indexed by vote count (0-5), the minimum votes for an anomaly and for an alert,
# and the direction labels.
SEVERITIES = ("Normal", "Watch", "Moderate", "High", "Critical", "Critical")
ANOMALY_VOTES = 2
ALERT_VOTES = 3
RISE = "Positive Spike"
FALL = "Negative Drop"
UNCHANGED = "Neutral"

# Bar columns stored with each anomaly record.
ANOMALY_RECORD_COLUMNS = ("symbol", "company", "date", "close", RETURN, "volume_ratio")


def with_rule_flags(
    features: DataFrame,
    series: Series = DAILY,
    thresholds: Thresholds = Thresholds(),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the flags of the four rule-based detectors.

    Set ``num_partitions`` to repartition features that are not yet partitioned by series. Band
    breaches are flagged first, so only the flag needs to be shuffled, not the band columns.
    """
    band_flagged = detectors.flag_band_breaches(features)
    flagged = (
        (
            band_flagged.repartition(num_partitions, *series.keys)
            if num_partitions
            else band_flagged
        )
        .transform(detectors.iqr_flags, RETURN, thresholds.iqr_multiplier, series)
        .transform(detectors.zscore_flags, RETURN, thresholds.zscore, series)
        .transform(detectors.volume_spike_flags, thresholds.volume_ratio)
    )
    columns = dict.fromkeys([*features.columns, "flag_iqr", *RULE_FLAGS])
    return flagged.selectExpr(
        *[quoted(name) for name in columns if name in flagged.columns]
    )


def rule_votes(
    features: DataFrame, series: Series = DAILY, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Flag and grade every bar using only the four rule-based detectors, entirely in the JVM."""
    return grade_bars(with_rule_flags(features, series, thresholds), RULE_FLAGS)


def detect_anomalies(
    features: DataFrame,
    series: Series = DAILY,
    thresholds: Thresholds = Thresholds(),
    forest_settings: ForestSettings = ForestSettings(),
    keep: Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Flag and grade every bar using all five detectors.

    The isolation forest runs last so that the rules can reuse the indicators' shuffle. Spark cannot
    prune columns through the forest step, so use ``keep`` to list those needed downstream.
    """
    flagged = with_rule_flags(features, series, thresholds, num_partitions)
    if keep is not None:
        required = {
            *series.keys,
            *series.order,
            *keep,
            RETURN,
            *forest_settings.features,
            *RULE_FLAGS,
        }
        flagged = flagged.drop(*set(flagged.columns) - required)
    return grade_bars(add_forest_flags(flagged, series, forest_settings), ALL_FLAGS)


def count_true_flags(flags: Iterable[str]) -> Column:
    """Count the true flags in each row. Each flag is a column name or SQL predicate."""
    return F.expr(" + ".join(f"if({flag}, 1, 0)" for flag in flags))


def grade_bars(flagged: DataFrame, flags: Sequence[str] = ALL_FLAGS) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly``, ``severity`` and ``anomaly_direction``."""
    when_clauses = " ".join(
        f"WHEN {votes} THEN '{name}'" for votes, name in enumerate(SEVERITIES)
    )
    direction = F.when(exceeds(RETURN, 0), RISE).when(exceeds(0, RETURN), FALL)
    grade_cols = {
        "is_anomaly": F.col("anomaly_score") >= ANOMALY_VOTES,
        "severity": F.expr(
            f"CASE anomaly_score {when_clauses} ELSE '{SEVERITIES[0]}' END"
        ),
        "anomaly_direction": direction.otherwise(UNCHANGED),
    }
    return flagged.withColumn(
        "anomaly_score", count_true_flags(map(quoted, flags))
    ).withColumns(grade_cols)


def is_alert() -> Column:
    """Return a predicate that matches bars graded High or Critical."""
    return F.col("anomaly_score") >= ALERT_VOTES


def build_anomaly_records(graded: DataFrame, detected_at: datetime) -> DataFrame:
    """Select the anomalies from graded daily bars, with detector flags and the run timestamp."""
    return graded.filter("is_anomaly").select(
        *ANOMALY_RECORD_COLUMNS,
        "anomaly_score",
        "severity",
        "anomaly_direction",
        *[flag for flag in ALL_FLAGS if flag in graded.columns],
        F.lit(detected_at).alias("detected_at"),
    )
