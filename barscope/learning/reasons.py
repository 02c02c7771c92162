"""Attribute the isolation forest scores of flagged bars to features using Shapley values."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.learning import forest_tasks, isolation
from barscope.learning.forests import restrict_to_available_features
from barscope.operators.bars import BAR_KEY
from barscope.settings import ForestSettings

REASON_NAMES = {
    "daily_return_pct": "return",
    "volume_ratio": "volume",
    "daily_range_pct": "range",
    "bb_width": "band_width",
}


def explain_forest_flags(
    bars: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return one row per daily bar flagged by its symbol's forest, with feature contributions.

    Each bar is rescored with every subset of its features replaced by the symbol's medians. A
    feature's ``..._effect`` is its Shapley value over those scores, so the effects sum to the bar's
    ``forest_score`` minus the baseline ``typical_score`` of an all-median bar. ``main_reason``
    names the feature with the largest effect.
    """
    settings = restrict_to_available_features(settings, bars)
    reasons = [REASON_NAMES.get(name, name) for name in settings.features]
    effect_columns = [f"{reason}_effect" for reason in reasons]
    added_columns = ["forest_score", "typical_score", *effect_columns]
    subset_masks, weights = _shapley_design(len(reasons))

    def explain_series(series):
        points = forest_tasks.to_feature_matrix(series, settings.features)
        forest, scores = forest_tasks.fit_and_score_points(points, settings)
        flagged = np.flatnonzero(scores > forest_tasks.compute_cutoff(scores, settings))

        medians = np.median(points, axis=1)[:, None, None]
        masked_points = np.where(
            subset_masks[:, :, None], points[:, None, flagged], medians
        )
        subset_scores = isolation.score(forest, masked_points.reshape(len(points), -1))
        subset_scores = subset_scores.reshape(masked_points.shape[1:])
        values = [scores[flagged], subset_scores[0], *(weights @ subset_scores)]
        columns = dict(zip(added_columns, values, strict=True))
        return forest_tasks.with_columns(series.take(flagged), columns)

    features_df = bars.select(*BAR_KEY, *settings.features)
    schema = ", ".join(
        [features_df.schema.toDDL(), *[f"{name} double" for name in added_columns]]
    )
    effect_structs = [
        F.struct(F.col(effect).alias("effect"), F.lit(reason).alias("reason"))
        for effect, reason in zip(effect_columns, reasons, strict=True)
    ]
    explained_df = features_df.groupBy("symbol").applyInArrow(explain_series, schema)
    return explained_df.withColumn(
        "main_reason", F.array_max(F.array(*effect_structs))["reason"]
    )


def _shapley_design(num_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each subset's feature mask and its signed weight in each feature's Shapley value."""
    subset_masks = (
        np.arange(2**num_features) >> np.arange(num_features)[:, None] & 1
    ).astype(bool)
    other_feature_counts = subset_masks.sum(axis=0) - subset_masks
    weight_by_size = np.array(
        [
            1 / (num_features * math.comb(num_features - 1, k))
            for k in range(num_features)
        ]
    )
    return (
        subset_masks,
        np.where(subset_masks, 1, -1) * weight_by_size[other_feature_counts],
    )
