"""Adjust historical bars for stock splits and find outliers that splits cause or mask."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barscope.functions.numeric import percent_change, ratio
from barscope.operators.bars import BAR_KEY
from barscope.operators.changes import get_latest_per_key
from barscope.operators.detectors import zscore_flags
from barscope.operators.series import DAILY
from barscope.settings import Thresholds
from barscope.sources.tables import PRICES


def get_effective_splits(notices: DataFrame) -> DataFrame:
    """Return the latest notice per symbol and ex-date, unless it is a cancellation or invalid."""
    dated_notices = notices.filter(F.col("ex_date").isNotNull())
    latest_notices = get_latest_per_key(
        dated_notices, ["symbol", "ex_date"], ["split_id"]
    )
    return latest_notices.filter((F.col("new_shares") > 0) & (F.col("old_shares") > 0))


def with_split_factor(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Add the cumulative price adjustment ``factor`` for all of the symbol's later splits."""
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("ex_date"))
    intervals = splits.select(
        F.col("symbol").alias("_symbol"),
        F.lead("ex_date").over(latest_first).alias("_from"),
        F.col("ex_date").alias("_until"),
        F.product(ratio("old_shares", "new_shares")).over(latest_first).alias("factor"),
    )
    day = F.col("date")
    in_interval = (day < F.col("_until")) & (
        F.col("_from").isNull() | (day >= F.col("_from"))
    )
    joined = bars.join(
        intervals, (F.col("symbol") == F.col("_symbol")) & in_interval, "left"
    )
    return joined.select(
        *bars.columns, F.coalesce("factor", F.lit(1.0)).alias("factor")
    )


def adjust_for_splits(
    bars: DataFrame, splits: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return split-adjusted prices and volumes, unrounded so that turnover is preserved."""
    prices = [(F.col(name) * F.col("factor")).alias(name) for name in PRICES]
    volume = ratio("volume", "factor").alias("volume")
    return with_split_factor(bars, splits).select(
        *BAR_KEY, *keep, "factor", *prices, volume
    )


def find_split_false_alarms(
    bars: DataFrame, splits: DataFrame, threshold: float = Thresholds.zscore
) -> DataFrame:
    """Find bars whose z-score flag changes after split adjustment.

    A ``false_alarm`` is flagged only on raw prices, and a ``hidden`` outlier only on adjusted ones.
    """
    close_exprs = {"raw_return": "close", "adjusted_return": "close * factor"}
    returns = {
        name: percent_change(close, f"lag({close}) OVER ({DAILY.window_sql})")
        for name, close in close_exprs.items()
    }
    # Spark would push a semi-join down to the raw deliveries, where one symbol can be a hot key.
    affected_bars = bars.join(splits.select("symbol").distinct(), "symbol")
    df = with_split_factor(affected_bars, splits).withColumns(returns)
    for name in returns:
        df = zscore_flags(df, name, threshold).withColumnRenamed(
            "flag_zscore", f"{name}_flag"
        )
    verdict = F.when(F.col("raw_return_flag"), "false_alarm").otherwise("hidden")
    mismatches = df.filter(F.col("raw_return_flag") != F.col("adjusted_return_flag"))
    return mismatches.select(*BAR_KEY, verdict.alias("verdict"), *returns)
