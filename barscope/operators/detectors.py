"""Rule-based anomaly detectors. Each adds a non-null boolean flag.

Statistics cover the whole series, including later rows, so a new bar can change earlier flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.functions.numeric import exceeds, finite, outside, quoted, zscore
from barscope.operators.indicators import RETURN
from barscope.operators.quantiles import GROUP_SIZE
from barscope.operators.series import DAILY, Series
from barscope.operators.statistics import with_moments, with_quantiles
from barscope.settings import ForestSettings, Thresholds

MOMENTS = ("series_mean", "series_deviation")
QUARTILES = {"q1": 0.25, "q3": 0.75}


def zscore_flags(
    rows: DataFrame,
    column: str = RETURN,
    threshold: float = Thresholds.zscore,
    series: Series = DAILY,
) -> DataFrame:
    """Add ``zscore`` and ``flag_zscore``, which marks absolute z-scores above ``threshold``."""
    with_stats = with_moments(rows, column, series)
    scored = with_stats.withColumn("zscore", zscore(quoted(column), *MOMENTS))
    flagged = scored.withColumn("flag_zscore", exceeds("abs(zscore)", threshold))
    return flagged.drop(*MOMENTS)


def iqr_flags(
    rows: DataFrame,
    column: str = RETURN,
    multiplier: float = Thresholds.iqr_multiplier,
    series: Series = DAILY,
) -> DataFrame:
    """Add the IQR fences of the series, and ``flag_iqr`` for values outside them.

    ``peers`` is the number of values used to compute the quartiles.
    """
    with_bounds = with_fences(
        with_quantiles(rows, column, QUARTILES, series), multiplier
    )
    flag = outside(quoted(column), "lower_fence", "upper_fence")
    flagged = with_bounds.withColumn("flag_iqr", flag).drop("peers", *QUARTILES)
    return flagged.withColumnRenamed(GROUP_SIZE, "peers")


def build_fence_exprs(multiplier: float) -> tuple[str, str]:
    """Build SQL expressions for the fences ``multiplier`` IQRs below ``q1`` and above ``q3``."""
    margin = f"{float(multiplier)}D * (q3 - q1)"
    return f"q1 - {margin}", f"q3 + {margin}"


def with_fences(
    quartiles: DataFrame, multiplier: float = Thresholds.iqr_multiplier
) -> DataFrame:
    lower, upper = map(F.expr, build_fence_exprs(multiplier))
    return quartiles.withColumns({"lower_fence": lower, "upper_fence": upper})


def flag_band_breaches(rows: DataFrame) -> DataFrame:
    """Add ``flag_bb`` for closes outside the Bollinger Bands; false if a band column is missing."""
    has_bands = {"bb_lower", "bb_upper"} <= set(rows.columns)
    flag = outside("close", "bb_lower", "bb_upper") if has_bands else F.lit(False)
    return rows.withColumn("flag_bb", flag)


def volume_spike_flags(
    rows: DataFrame, threshold: float = Thresholds.volume_ratio
) -> DataFrame:
    """Add ``flag_volume`` for ``volume_ratio`` above the threshold; false without that column."""
    flag = (
        exceeds("volume_ratio", threshold)
        if "volume_ratio" in rows.columns
        else F.lit(False)
    )
    return rows.withColumn("flag_volume", flag)


def apply_contamination_cutoff(
    rows: DataFrame,
    column: str,
    contamination: float = ForestSettings.contamination,
    series: Series = DAILY,
) -> DataFrame:
    """Add ``cutoff`` and ``flagged`` for the top ``contamination`` fraction of scores per series.

    Tied scores always get the same flag.
    """
    with_cutoff = with_quantiles(rows, column, {"cutoff": 1 - contamination}, series)
    return with_cutoff.withColumn("flagged", exceeds(quoted(column), "cutoff")).drop(
        GROUP_SIZE
    )


def compute_point_in_time_zscore(
    rows: DataFrame, column: str = RETURN, threshold: float = Thresholds.zscore
) -> DataFrame:
    """Compare point-in-time z-score flags with flags computed over the full series.

    ``zscore`` and ``flag_then`` use only values up to and including the current row, counted in
    ``history``. ``flag_now`` uses all values.
    """
    value = finite(quoted(column))
    expanding_window = DAILY.so_far
    running_stats = {
        "history": F.count(value).over(expanding_window),
        "series_mean": F.avg(value).over(expanding_window),
        "series_deviation": F.stddev_samp(value).over(expanding_window),
    }
    return (
        zscore_flags(rows, column, threshold)
        .withColumnRenamed("flag_zscore", "flag_now")
        .withColumns(running_stats)
        .withColumn("zscore", zscore(quoted(column), *MOMENTS))
        .withColumn("flag_then", exceeds("abs(zscore)", threshold))
        .drop(*MOMENTS)
    )
