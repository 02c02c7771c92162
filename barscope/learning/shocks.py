"""Estimate the probability that a bar is a true market event, trained on labelled event days.

The model is a logistic regression on a few binned signals. Binning needs no scaling, is robust to
missing values and bad ticks, and allows bars to be pre-aggregated into counts per bin combination.
After a single pass over the data, the solver iterates over a table of bounded size.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.functions.numeric import finite, quoted, ratio
from barscope.learning.convergence import GIVE_UP_AFTER, require_convergence
from barscope.operators.indicators import RETURN
from barscope.storage.scratch import materialize

SHOCK_INPUTS = (RETURN, "volatility_20d", "volume_ratio", "daily_range_pct")

# Bin edges: the thresholds above which each signal's effect may change.
SIGNAL_THRESHOLDS = {
    "volume_ratio": (0.6, 0.8, 1.0, 1.25, 1.5, 1.75, 2.0, 2.5, 3.0, 4.0, 5.0, 8.0),
    "move_pct": (1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 12.0, 20.0, 30.0),
    "move_in_deviations": (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 4.0),
    "range_pct": (1.0, 2.0, 4.0, 6.0, 9.0),
}
INTERCEPT = "intercept"

# Precision of the Gaussian prior on each threshold's weight; regularises bins with few events.
PRIOR_PRECISION = 1.0


def fit_shock_model(labelled_df: DataFrame) -> DataFrame:
    """Fit on indicator rows labelled with ``is_shock``; return the model as a small, storable table.

    Each row adds its ``weight`` to the log-odds of bars whose ``signal`` exceeds ``above``.
    """
    signals = _signals()
    bin_columns = [
        F.expr(
            " + ".join(_is_above(name, threshold) for threshold in thresholds)
        ).alias(name)
        for name, thresholds in SIGNAL_THRESHOLDS.items()
    ]
    label = F.col("is_shock").cast("double").alias("label")
    counts = labelled_df.withColumns(signals).groupBy(*bin_columns, label).count()
    # At most two rows per bin combination. A single sorted partition keeps sums deterministic.
    training_df = materialize(
        counts.repartition(1).sortWithinPartitions(*SIGNAL_THRESHOLDS, "label")
    )
    num_bars, num_shocks = training_df.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()

    terms = [
        (name, bin_index, threshold)
        for name in SIGNAL_THRESHOLDS
        for bin_index, threshold in enumerate(SIGNAL_THRESHOLDS[name])
    ]
    if not num_shocks or num_shocks == num_bars:
        weights = [(INTERCEPT, 0.0, _smoothed_log_odds(num_shocks or 0, num_bars or 0))]
    else:
        features = F.array(
            *[F.expr(f"double({name} > {bin_index})") for name, bin_index, _ in terms]
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_PRECISION / num_bars,
            standardization=False,
            maxIter=GIVE_UP_AFTER,
        )
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector(features))
        )
        require_convergence("the event classifier", model.summary.totalIterations)
        weights = [(INTERCEPT, 0.0, model.intercept)] + [
            (name, threshold, float(weight))
            for (name, _, threshold), weight in zip(
                terms, model.coefficients, strict=True
            )
        ]
    model_table = pa.table(
        list(zip(*weights, strict=True)), names=["signal", "above", "weight"]
    )
    return labelled_df.sparkSession.createDataFrame(model_table).coalesce(1)


def with_shock_probability(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the event ``probability``. The model is inlined as an expression to avoid a join."""
    terms = [
        f"{weight}D * {1 if signal == INTERCEPT else _is_above(signal, threshold)}"
        for signal, threshold, weight in sorted(
            model.select("signal", "above", "weight").collect()
        )
    ]
    signals = _signals()
    probability = F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")
    return (
        features.withColumns(signals)
        .withColumn("probability", probability)
        .drop(*signals)
    )


def _signals() -> dict[str, Column]:
    abs_return = f"abs({RETURN})"
    return {
        "_volume_ratio": finite("volume_ratio"),
        "_move_pct": finite(abs_return),
        "_move_in_deviations": ratio(abs_return, "volatility_20d"),
        "_range_pct": finite("daily_range_pct"),
    }


def _is_above(signal: str, threshold: float) -> str:
    return f"if({quoted('_' + signal)} > {threshold}D, 1, 0)"


def _smoothed_log_odds(num_shocks: float, num_bars: float) -> float:
    """Return the smoothed base-rate log-odds, used when the training data has only one class."""
    return math.log((num_shocks + 0.5) / (num_bars - num_shocks + 0.5))
