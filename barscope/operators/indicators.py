"""The fifteen technical indicators.

Windows are measured in bars, not days: calendar gaps are not filled and do not reset a window.
An average is null until its window is fully populated. Undefined results are also null.
"""

from __future__ import annotations

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.functions.numeric import exceeds, finite, percent_change, quoted, ratio
from barscope.functions.rolling import rolling_deviation, rolling_mean
from barscope.operators.bars import with_finite_prices
from barscope.operators.series import DAILY, Series, apply_over_series

RETURN = "daily_return_pct"

INDICATORS = (
    RETURN,
    "log_return",
    "ma_5",
    "ma_20",
    "ma_50",
    "volatility_20d",
    "bb_upper",
    "bb_lower",
    "bb_width",
    "rsi_14",
    "volume_ma20",
    "volume_ratio",
    "daily_range_pct",
    "gap_pct",
    "trend_signal",
)

# Window sizes in bars, the Bollinger Band half-width in standard deviations, and the epsilon added
# to the average loss to avoid division by zero in the RSI.
MOVING_AVERAGE_BARS = (5, 20, 50)
VOLATILITY_BARS = 20
VOLUME_BARS = 20
RSI_BARS = 14
BAND_DEVIATIONS = 2
RSI_LOSS_FLOOR = 1e-9

BULLISH, BEARISH = "Bullish", "Bearish"

# The number of preceding bars needed to compute a bar's indicators.
LOOKBACK = max(MOVING_AVERAGE_BARS) - 1

BandBasis = Literal["returns", "price"]
BAND_SOURCES = {"returns": "volatility_20d", "price": "_price_deviation"}

Fill = Literal["pad"] | None


def engineer_features(
    bars: DataFrame,
    series: Series = DAILY,
    band_basis: BandBasis = "returns",
    fill: Fill = None,
) -> DataFrame:
    """Add all indicators, then drop bars with a null return, such as the first of a series.

    The dropped bars still contribute to the windows of later bars.
    """
    return drop_null_returns(with_indicators(bars, series, band_basis, fill))


def with_indicators(
    bars: DataFrame,
    series: Series = DAILY,
    band_basis: BandBasis = "returns",
    fill: Fill = None,
) -> DataFrame:
    """Add all indicators to every bar. Other columns pass through.

    By default the bands are the mean price +/- two standard deviations of the *percent returns*,
    so they are narrow and often breached for high-priced stocks; severities are calibrated to that.
    ``band_basis="price"`` gives standard Bollinger Bands, using the standard deviation of closes.

    ``fill="pad"`` forward-fills missing closes when computing the return, which also affects the
    volatility and the bands. Nothing else is filled. This requires a bounded series.

    Selecting a subset of indicators afterwards is cheap: Spark prunes unused window expressions.
    """
    if band_basis not in BAND_SOURCES:
        raise ValueError(
            f"band_basis must be one of {list(BAND_SOURCES)}, not {band_basis!r}"
        )
    if fill not in (None, "pad") or (fill and not series.bounded):
        raise ValueError(
            f"fill must be None, or 'pad' for a bounded series, not {fill!r}"
        )
    add_indicators = partial(
        _compute_indicators, band_deviation=BAND_SOURCES[band_basis], fill=fill
    )
    features = apply_over_series(
        with_finite_prices(bars), series, LOOKBACK, add_indicators
    )
    passthrough_cols = [quoted(name) for name in bars.columns if name not in INDICATORS]
    return features.selectExpr(*passthrough_cols, *INDICATORS)


def drop_null_returns(bars: DataFrame) -> DataFrame:
    return bars.filter(F.isnotnull(RETURN))


def returns(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add the percent return from the previous close, dropping bars where it is null."""
    return drop_null_returns(
        apply_over_series(bars, series, 1, _with_return).drop("_previous")
    )


def compute_padded_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns on forward-filled closes, so the return after a null close is kept."""
    filled = bars.select(
        "symbol",
        "date",
        F.last("close", ignorenulls=True).over(DAILY.so_far).alias("close"),
        F.col("close").isNull().alias("was_filled"),
    )
    return returns(filled).withColumnRenamed("close", "filled_close")


def with_volume_ratio(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add the 20-bar average volume, including the current bar, and the volume's ratio to it."""

    def add_volume_ratio(df: DataFrame, bounded_series: Series) -> DataFrame:
        mean_volume = rolling_mean("volume", VOLUME_BARS, bounded_series.window_sql)
        with_mean = df.withColumn("volume_ma20", mean_volume)
        return with_mean.withColumn("volume_ratio", ratio("volume", "volume_ma20"))

    return apply_over_series(bars, series, VOLUME_BARS - 1, add_volume_ratio)


def _with_return(bars: DataFrame, series: Series, fill: Fill = None) -> DataFrame:
    window = series.window_sql
    lagged = bars.withColumn("_previous", F.expr(f"lag(close) OVER ({window})"))
    if not fill:
        return lagged.withColumn(RETURN, percent_change("close", "_previous"))
    filled = lagged.withColumn(
        "_known", F.expr(f"lag(close) IGNORE NULLS OVER ({window})")
    )
    return filled.withColumn(
        RETURN, percent_change("coalesce(close, _known)", "_known")
    )


def _compute_indicators(
    bars: DataFrame, series: Series, band_deviation: str, fill: Fill
) -> DataFrame:
    window = series.window_sql
    rolling_cols = {
        **{
            f"ma_{size}": rolling_mean("close", size, window)
            for size in MOVING_AVERAGE_BARS
        },
        "volatility_20d": rolling_deviation(RETURN, VOLATILITY_BARS, window),
        "volume_ma20": rolling_mean("volume", VOLUME_BARS, window),
        "_price_deviation": rolling_deviation("close", VOLATILITY_BARS, window),
        # Unlike greatest(), these expressions propagate nulls.
        "_gain": rolling_mean(
            "if(close < _previous, 0, close - _previous)", RSI_BARS, window
        ),
        "_loss": rolling_mean(
            "if(close > _previous, 0, _previous - close)", RSI_BARS, window
        ),
    }
    upper = f"ma_20 + {BAND_DEVIATIONS} * {band_deviation}"
    lower = f"ma_20 - {BAND_DEVIATIONS} * {band_deviation}"
    derived_cols = {
        **{name: finite(name) for name in rolling_cols if name in INDICATORS},
        "log_return": F.ln(ratio("close", "_previous")),
        "bb_upper": finite(upper),
        "bb_lower": finite(lower),
        "bb_width": ratio(f"({upper}) - ({lower})", "ma_20"),
        "rsi_14": finite(f"100 - 100 / (1 + _gain / (_loss + {RSI_LOSS_FLOOR}))"),
        "volume_ratio": ratio("volume", "volume_ma20"),
        "daily_range_pct": ratio("100 * (high - low)", "close"),
        "gap_pct": ratio("100 * (open - _previous)", "_previous"),
        "trend_signal": F.when(exceeds("ma_5", "ma_20"), BULLISH).otherwise(BEARISH),
    }
    return (
        _with_return(bars, series, fill)
        .withColumns(rolling_cols)
        .withColumns(derived_cols)
    )
