"""Recursive reference isolation forest that follows the paper, used to validate the optimized one."""

from __future__ import annotations

import math

import numpy as np


def expected_path_length(sample_size: int) -> float:
    if sample_size <= 2:
        return float(sample_size == 2)
    return (
        2 * (math.log(sample_size - 1) + np.euler_gamma)
        - 2 * (sample_size - 1) / sample_size
    )


def compute_reference_scores(
    train_points: np.ndarray, test_points: np.ndarray | None = None
) -> np.ndarray:
    """Compute anomaly scores from 200 trees, each fit on up to 256 points (one per matrix row)."""
    rng = np.random.default_rng(2024)
    test_points = train_points if test_points is None else test_points
    sample_size = min(256, len(train_points))
    path_lengths = np.zeros(len(test_points))

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        candidate_features = []
        if len(sample) > 1 and depth < math.ceil(math.log2(sample_size)):
            low, high = sample.min(axis=0), sample.max(axis=0)
            candidate_features = np.flatnonzero(low < high)
        if not len(candidate_features):
            path_lengths[indices] += depth + expected_path_length(len(sample))
            return
        feature = candidate_features[rng.integers(len(candidate_features))]
        threshold = rng.uniform(low[feature], high[feature])
        sample_left = sample[:, feature] <= threshold
        test_left = test_points[indices, feature] <= threshold
        grow_tree(sample[sample_left], indices[test_left], depth + 1)
        grow_tree(sample[~sample_left], indices[~test_left], depth + 1)

    for _ in range(200):
        grow_tree(
            rng.choice(train_points, sample_size, replace=False),
            np.arange(len(test_points)),
            0,
        )
    return 2 ** (-path_lengths / 200 / expected_path_length(sample_size))


def top_share(scores: np.ndarray) -> np.ndarray:
    return scores > np.quantile(scores, 0.96)


def assert_forests_agree(
    scores, flags, other_scores, other_flags, min_overlap: float = 0.75
) -> None:
    """Assert that two independently randomized forests differ only on borderline points."""
    assert np.mean(np.abs(np.asarray(scores) - other_scores) <= 0.05) >= 0.95
    assert np.sum(np.asarray(flags) & other_flags) >= min_overlap * np.sum(flags) > 0
