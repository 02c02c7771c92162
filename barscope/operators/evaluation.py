"""Detector evaluation: pairwise agreement, recall on known events and threshold sensitivity."""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.functions.numeric import exceeds, outside, ratio
from barscope.operators.bars import BAR_KEY
from barscope.operators.detectors import (
    QUARTILES,
    flag_band_breaches,
    build_fence_exprs,
    zscore_flags,
)
from barscope.operators.ensemble import (
    ALL_FLAGS,
    ANOMALY_VOTES,
    RULE_FLAGS,
    count_true_flags,
    grade_bars,
    is_alert,
    rule_votes,
)
from barscope.operators.indicators import RETURN, engineer_features, with_indicators
from barscope.operators.series import DAILY
from barscope.operators.statistics import with_quantiles


def with_shock_label(bars: DataFrame, known_shocks: DataFrame) -> DataFrame:
    """Add ``is_shock``, deduplicating the known shocks by symbol and date."""
    labels = (
        known_shocks.select(*BAR_KEY).distinct().withColumn("is_shock", F.lit(True))
    )
    return bars.join(labels, BAR_KEY, "left").fillna({"is_shock": False})


def detector_agreement(graded: DataFrame) -> DataFrame:
    """Compute contingency counts and Jaccard similarity for each pair of detectors present."""
    flags = _get_detector_flags(graded)
    pair_counts = [
        F.struct(
            F.lit(a).alias("detector_a"),
            F.lit(b).alias("detector_b"),
            F.count_if(flags[a] & flags[b]).alias("both_flag"),
            F.count_if(flags[a] & ~flags[b]).alias("only_a"),
            F.count_if(~flags[a] & flags[b]).alias("only_b"),
            F.count_if(~flags[a] & ~flags[b]).alias("neither"),
        )
        for a, b in itertools.combinations(sorted(flags), 2)
    ]
    jaccard = ratio("both_flag", "both_flag + only_a + only_b")
    return _aggregate_to_rows(graded, pair_counts).withColumn("jaccard", jaccard)


def detector_recall(graded: DataFrame, known_shocks: DataFrame) -> DataFrame:
    """Compute hit rate and recall on known shocks for each detector, and for anomalies and alerts."""
    flags = _get_detector_flags(graded) | {
        "anomaly": F.col("is_anomaly"),
        "alert": is_alert(),
    }
    counts = [
        F.struct(
            F.lit(name).alias("detector"),
            F.count_if(flag).alias("flagged"),
            F.count_if("is_shock").alias("shocks"),
            F.count_if(flag & F.col("is_shock")).alias("hits"),
        )
        for name, flag in flags.items()
    ]
    rates = {"hit_rate": ratio("hits", "flagged"), "recall": ratio("hits", "shocks")}
    return _aggregate_to_rows(
        with_shock_label(graded, known_shocks), counts
    ).withColumns(rates)


def threshold_sweep(
    features: DataFrame,
    z_thresholds: Sequence[float] = (2.0, 2.5, 3.0),
    iqr_multipliers: Sequence[float] = (1.5, 2.0, 3.0),
    volume_thresholds: Sequence[float] = (2.0, 2.5, 3.0),
) -> DataFrame:
    """Count rule-based anomalies, alerts and affected symbols for every threshold combination.

    Bars are scored once and grouped by the strictest value of each threshold that still flags
    them. Only these pre-aggregated counts are exploded across the parameter grid.
    """
    rules = {
        "z_threshold": (
            z_thresholds,
            lambda threshold: exceeds("abs(zscore)", threshold),
        ),
        "iqr_multiplier": (
            iqr_multipliers,
            lambda m: outside(RETURN, *build_fence_exprs(m)),
        ),
        "volume_threshold": (
            volume_thresholds,
            lambda threshold: exceeds("volume_ratio", threshold),
        ),
    }
    max_thresholds = [
        F.array_max(F.array(*[F.when(predicate(v), float(v)) for v in values])).alias(
            f"_{name}"
        )
        for name, (values, predicate) in rules.items()
    ]
    with_stats = with_quantiles(
        flag_band_breaches(zscore_flags(features)), RETURN, QUARTILES, DAILY
    )
    bar_counts = with_stats.groupBy("symbol", "flag_bb", *max_thresholds).count()

    combinations = itertools.product(
        *[sorted(set(values)) for values, _ in rules.values()]
    )
    param_grid = F.from_json(
        F.lit(
            json.dumps(
                [dict(zip(rules, params, strict=True)) for params in combinations]
            )
        ),
        f"array<struct<{', '.join(f'{name}: double' for name in rules)}>>",
    )
    flags = ["flag_bb", *[f"{name} <= _{name}" for name in rules]]
    per_symbol = (
        bar_counts.select("*", F.inline(param_grid))
        .withColumn("anomaly_score", count_true_flags(flags))
        .filter(F.col("anomaly_score") >= ANOMALY_VOTES)
        .groupBy("symbol", *rules)
        .agg(
            F.sum("count").alias("anomalies"),
            F.sum(F.when(is_alert(), F.col("count"))).alias("alerts"),
        )
    )
    grid_df = features.sparkSession.range(1, numPartitions=1).select(
        F.inline(param_grid)
    )
    return (
        per_symbol.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(*rules)
        .agg(
            F.sum("anomalies").alias("anomalies"),
            F.sum("alerts").alias("alerts"),
            F.count("symbol").alias("symbols"),
        )
        .fillna(0)
    )


def compare_band_bases(bars: DataFrame) -> DataFrame:
    """Count severity transitions when standard Bollinger Bands replace the default bands.

    The default bands are so narrow for high-priced stocks that they flag almost every bar. This
    shows how much each severity level depends on that flag.
    """
    price_based = flag_band_breaches(with_indicators(bars, band_basis="price"))
    flagged = price_based.select(
        *bars.columns, F.col("flag_bb").alias("_textbook_flag")
    )
    overrides = {
        "default_severity": F.col("severity"),
        "flag_bb": F.col("_textbook_flag"),
    }
    regraded = grade_bars(
        rule_votes(engineer_features(flagged)).withColumns(overrides), RULE_FLAGS
    )
    transitions = regraded.groupBy(
        "default_severity", F.col("severity").alias("textbook_severity")
    )
    return transitions.agg(F.count("*").alias("bars"))


def _get_detector_flags(graded: DataFrame) -> dict[str, Column]:
    return {
        name.removeprefix("flag_"): F.col(name)
        for name in ALL_FLAGS
        if name in graded.columns
    }


def _aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute aggregate structs in one pass and return one row per struct, even for empty input."""
    return df.agg(F.array(*agg_structs).alias("totals")).select(F.inline("totals"))
