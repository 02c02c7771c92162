"""Post-detection analysis of anomalies: episodes, forward returns and score revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.functions.numeric import percent_change
from barscope.operators.bars import BAR_KEY
from barscope.operators.ensemble import ALERT_VOTES, ANOMALY_VOTES
from barscope.operators.quantiles import exact_quantiles
from barscope.operators.series import DAILY
from barscope.operators.trends import with_segment_number
from barscope.storage.scratch import materialize


def find_anomaly_episodes(graded: DataFrame, max_gap: int = 5) -> DataFrame:
    """Group anomalies up to ``max_gap`` bars apart into episodes, so an event is reviewed once."""
    numbered = graded.withColumn("_place", F.row_number().over(DAILY.window))
    gap = F.col("_place") - F.lag("_place").over(DAILY.window)
    peak = F.min(F.struct(-F.col("anomaly_score"), "date"))
    return (
        with_segment_number(numbered.filter("is_anomaly"), gap > max_gap)
        .groupBy("symbol", "stretch")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("anomalies"),
            F.max("anomaly_score").alias("peak_score"),
            peak["date"].alias("peak_date"),
        )
        .drop("stretch")
    )


def compute_post_anomaly_returns(
    graded: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Summarize forward returns after anomalies by severity, direction and horizon (in bars)."""
    group_keys = ["severity", "anomaly_direction", "horizon"]
    forward_closes = [
        F.struct(
            F.lit(h).alias("horizon"), F.lead("close", h).over(DAILY.window).alias("to")
        )
        for h in horizons
    ]
    forward_return = F.col("forward_return")
    observations = materialize(
        graded.withColumn("_later", F.array(*forward_closes))
        .filter(F.col("is_anomaly") & (F.col("close") > 0))
        .select("*", F.inline("_later"))
        .select(*group_keys, percent_change("to", "close").alias("forward_return"))
        .filter(forward_return.isNotNull())
    )
    summary = observations.groupBy(*group_keys).agg(
        F.count("*").alias("cases"),
        F.avg(forward_return).alias("mean_return"),
        F.avg((forward_return > 0).cast("double")).alias("share_up"),
    )
    medians = exact_quantiles(
        observations, "forward_return", group_keys, {"median_return": 0.5}
    )
    joined = summary.join(medians, group_keys)
    return joined.select(
        *group_keys, "cases", "mean_return", "median_return", "share_up"
    )


def find_anomaly_revisions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Find bars whose score changed between two runs and that are anomalies in at least one."""

    def select_scores(graded: DataFrame, alias: str) -> DataFrame:
        return graded.select(*BAR_KEY, F.col("anomaly_score").alias(alias))

    old_score = F.coalesce("old_score", F.lit(0))
    new_score = F.coalesce("new_score", F.lit(0))
    change_type = (
        F.when(old_score < ANOMALY_VOTES, "raised")
        .when(new_score < ANOMALY_VOTES, "cleared")
        .otherwise("regraded")
    )
    return (
        select_scores(old_df, "old_score")
        .join(select_scores(new_df, "new_score"), BAR_KEY, "full")
        .filter(
            (old_score != new_score)
            & (F.greatest(old_score, new_score) >= ANOMALY_VOTES)
        )
        .withColumn("change", change_type)
        .withColumn("new_alert", (new_score >= ALERT_VOTES) & (old_score < ALERT_VOTES))
    )
