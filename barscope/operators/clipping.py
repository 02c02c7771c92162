"""Sigma clipping: apply the z-score test iteratively, excluding previously detected outliers."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barscope.functions.numeric import TOLERANCE, finite, quoted
from barscope.operators.bars import BAR_KEY
from barscope.operators.indicators import RETURN
from barscope.settings import Thresholds


def find_sigma_clipped_outliers(
    bars: DataFrame, column: str = RETURN, threshold: float = Thresholds.zscore
) -> DataFrame:
    """Return the clipped daily bars with their iteration (``round_no``) and ``zscore``.

    An extreme move inflates the standard deviation and masks smaller outliers, which later
    iterations detect. Symbols converge at different rates and a daily series is short, so each
    runs to convergence in a single task. This avoids shuffling the whole table on every iteration.
    """

    def sigma_clip(table):
        table = table.sort_by("date")
        values = table[column].to_numpy()
        removal_round = np.zeros(len(values), np.int32)
        zscores = np.zeros(len(values))
        for round_no in itertools.count(1):
            remaining = np.flatnonzero(removal_round == 0)
            stddev = values[remaining].std(ddof=1) if len(remaining) > 1 else 0.0
            if stddev < TOLERANCE:
                break
            zscores[remaining] = (values[remaining] - values[remaining].mean()) / stddev
            outliers = remaining[
                np.abs(zscores[remaining]) * (1 - TOLERANCE) > threshold
            ]
            if not len(outliers):
                break
            removal_round[outliers] = round_no
        result = table.append_column("round_no", pa.array(removal_round))
        return result.append_column("zscore", pa.array(zscores)).filter(
            removal_round > 0
        )

    valid_bars = bars.select(*BAR_KEY, column).filter(
        finite(quoted(column)).isNotNull()
    )
    schema = f"{valid_bars.schema.toDDL()}, round_no int, zscore double"
    return valid_bars.groupBy("symbol").applyInArrow(sigma_clip, schema)
