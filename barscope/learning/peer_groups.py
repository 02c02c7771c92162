"""Cluster symbols by volatility and trading activity using k-means."""

from __future__ import annotations

import math
import operator
from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.jobs.concurrency import run_concurrently
from barscope.learning.convergence import GIVE_UP_AFTER, require_convergence
from barscope.operators.series import Series
from barscope.operators.statistics import standardize
from barscope.storage.scratch import materialize_with_metrics

# Indicators whose per-symbol medians are the features, mapped to their standardised column names.
CLUSTER_FEATURES = {
    "volatility_20d": "z_volatility",
    "daily_range_pct": "z_range",
    "volume_ratio": "z_volume_ratio",
}
SCALED_COLUMNS = list(CLUSTER_FEATURES.values())
ALL_SYMBOLS = Series((), ("symbol",))

NUM_INITS = 12
CONVERGENCE_TOLERANCE = 1e-9
POINTS_PER_TASK = 250_000


def cluster_symbols(
    market_data: DataFrame, groups: int = 3, seed: int = 42
) -> DataFrame:
    """Return each symbol's standardised features and ``cluster``, numbered by ascending volatility.

    k-means is sensitive to initialisation, so several runs are fitted to convergence on all symbols
    and the lowest-cost one is selected. Fewer than ``groups`` clusters are returned only if there
    are fewer distinct points.
    """
    medians = market_data.groupBy("symbol").agg(
        *[F.median(name).alias(name) for name in CLUSTER_FEATURES]
    )
    symbol_features, metrics = materialize_with_metrics(
        medians.dropna(), symbols=F.count("*")
    )
    scaled_df = standardize(symbol_features, CLUSTER_FEATURES, ALL_SYMBOLS).select(
        "symbol", *SCALED_COLUMNS
    )
    if not metrics["symbols"]:
        return scaled_df.withColumn("cluster", F.lit(0))

    # Initial centroids are sampled per partition, so the layout must depend only on the symbols.
    num_partitions = math.ceil(metrics["symbols"] / POINTS_PER_TASK)
    sorted_df = scaled_df.repartition(num_partitions, "symbol").sortWithinPartitions(
        "symbol"
    )
    vectors = sorted_df.select(
        array_to_vector(F.array(*SCALED_COLUMNS)).alias("features")
    ).persist()
    try:
        runs = [
            partial(_run_kmeans, vectors, groups, seed + i) for i in range(NUM_INITS)
        ]
        _, centres = min(run_concurrently(scaled_df.sparkSession, *runs))
    finally:
        vectors.unpersist()
    return scaled_df.withColumn("cluster", _nearest_centroid(centres))


def _run_kmeans(
    vectors: DataFrame, groups: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Run k-means once to convergence and return the training cost and sorted centroids."""
    model = KMeans(
        k=groups, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=GIVE_UP_AFTER
    ).fit(vectors)
    require_convergence("k-means", model.summary.numIter)
    return model.summary.trainingCost, sorted(
        centre.tolist() for centre in model.clusterCenters()
    )


def _squared_distance(centre: list[float]) -> Column:
    diffs = [
        F.col(name) - value for name, value in zip(SCALED_COLUMNS, centre, strict=True)
    ]
    return reduce(operator.add, [diff * diff for diff in diffs])


def _nearest_centroid(centres: list[list[float]]) -> Column:
    distances = F.array(*map(_squared_distance, centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
