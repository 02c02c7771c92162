"""Executor-side functions that fit and apply isolation forests on Arrow tables of bars."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from barscope.learning import isolation
from barscope.settings import ForestSettings

# Column type of a serialized forest. The node arrays are packed as little-endian bytes.
FOREST_TYPE = (
    "struct<features: array<string>, trees: bigint, sample_size: bigint, "
    "node_features: binary, node_values: binary>"
)

UTC_INSTANT = pa.timestamp("us", "UTC")

# Larger than all working arrays of one daily series, but below glibc's maximum mmap threshold.
WORKING_BYTES = 24_000_000


def fit_and_score_series(bars: pa.Table, settings: ForestSettings) -> pa.Table:
    """Fit a forest to a whole series and add the ``forest_score`` and ``cutoff`` columns."""
    _, scores = fit_and_score_points(
        to_feature_matrix(bars, settings.features), settings
    )
    cutoffs = np.full(len(scores), compute_cutoff(scores, settings))
    return with_columns(bars, {"forest_score": scores, "cutoff": cutoffs})


def fit_series(
    bars: pa.Table, settings: ForestSettings, labels: Sequence[str], with_cutoff: bool
) -> pa.Table:
    """Fit a model; return one row of ``labels`` columns, training ``cutoff`` and ``forest``."""
    feature_matrix = to_feature_matrix(bars, settings.features)
    if with_cutoff:
        forest, scores = fit_and_score_points(feature_matrix, settings)
        cutoff = compute_cutoff(scores, settings)
    else:
        forest = fit_forest(feature_matrix, settings)
        cutoff = None
    fields = {
        "features": list(settings.features),
        "trees": forest.trees,
        "sample_size": forest.sample_size,
        "node_features": forest.node_features.tobytes(),
        "node_values": forest.node_values.astype("<f8").tobytes(),
    }
    forest_struct = pa.StructArray.from_arrays(
        [[value] for value in fields.values()], list(fields)
    )
    model_columns = {
        "cutoff": pa.array([cutoff], pa.float64()),
        "forest": forest_struct,
    }
    return with_columns(bars.select(labels).slice(0, 1), model_columns)


def score_group(bars: pa.Table, models: pa.Table) -> pa.Table:
    """Add ``forest_score`` and the model's ``train_rows`` and ``cutoff``; null without a model."""
    if len(models):
        scores = pa.array(apply_forest(models["forest"][0].as_py(), bars))
        model_indices = pa.array(np.zeros(len(bars), np.int64))
    else:
        scores, model_indices = pa.nulls(len(bars), pa.float64()), pa.nulls(
            len(bars), pa.int64()
        )
    model_columns = {
        name: models[name].take(model_indices) for name in ("train_rows", "cutoff")
    }
    return with_columns(bars, {"forest_score": scores, **model_columns})


def apply_forest(
    serialized_forest: dict, bars: pa.Table | pa.RecordBatch
) -> np.ndarray:
    forest = isolation.Forest(
        serialized_forest["trees"],
        serialized_forest["sample_size"],
        np.frombuffer(serialized_forest["node_features"], np.int8),
        np.frombuffer(serialized_forest["node_values"], "<f8"),
    )
    return isolation.score(
        forest, to_feature_matrix(bars, serialized_forest["features"])
    )


def with_columns(bars: pa.Table, new_columns: dict) -> pa.Table:
    """Add columns to an Arrow table and cast its timezone-aware timestamps to UTC.

    Spark passes timestamps in the session time zone but expects UTC in the result.
    """
    columns = {
        name: values.cast(UTC_INSTANT) if getattr(values.type, "tz", None) else values
        for name, values in zip(bars.column_names, bars.columns, strict=True)
    }
    return pa.table(columns | new_columns)


def to_feature_matrix(
    bars: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    """Build the feature matrix, zero-filling infinite and missing values (e.g. on warm-up bars)."""
    columns = [bars[name].to_numpy(zero_copy_only=False) for name in features]
    return np.nan_to_num(np.array(columns, np.float64), nan=0.0, posinf=0.0, neginf=0.0)


def fit_forest(
    feature_matrix: np.ndarray, settings: ForestSettings
) -> isolation.Forest:
    return isolation.fit(
        feature_matrix, settings.trees, settings.sample_size, settings.seed
    )


def fit_and_score_points(
    feature_matrix: np.ndarray, settings: ForestSettings
) -> tuple[isolation.Forest, np.ndarray]:
    _retain_working_memory()
    return isolation.fit_and_score(
        feature_matrix, settings.trees, settings.sample_size, settings.seed
    )


def compute_cutoff(scores: np.ndarray, settings: ForestSettings) -> float:
    return float(np.quantile(scores, 1 - settings.contamination))


def _retain_working_memory() -> None:
    """Keep the allocator from releasing memory to the OS between series, to avoid page faults.

    glibc retains free memory in proportion to the largest block freed so far. This block is never
    accessed, so it costs nothing with other allocators.
    """
    np.empty(WORKING_BYTES, np.uint8)
