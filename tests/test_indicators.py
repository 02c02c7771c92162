"""Tests that compare the indicators with hand-computed values and with pandas."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barscope.operators.bars import aggregate_weekly_bars
from barscope.operators.indicators import (
    INDICATORS,
    RETURN,
    engineer_features,
    compute_padded_returns,
    with_indicators,
    with_volume_ratio,
)
from tests.comparing import assert_same_rows, column
from tests.markets import (
    BAR_SCHEMA,
    FIRST_DAY,
    day,
    create_dataframe,
    generate_random_bars,
    create_daily_bars,
)

RISING_CLOSES = [100.0 + offset for offset in range(60)]


def index_by_bar_number(features) -> dict:
    return {(row.date - FIRST_DAY).days + 1: row for row in features.collect()}


@pytest.fixture(scope="module")
def ramp(spark):
    return index_by_bar_number(
        engineer_features(create_daily_bars(spark, RISING_CLOSES))
    )


def test_first_bar_is_dropped_but_included_in_windows(ramp):
    assert sorted(ramp) == list(range(2, 61))
    assert ramp[5].ma_5 == pytest.approx(102)


@pytest.mark.parametrize(
    ("name", "first_bar", "first_value"),
    [
        (RETURN, 2, 1.0),
        ("log_return", 2, math.log(1.01)),
        ("gap_pct", 2, 0.5),
        ("daily_range_pct", 2, 200 / 101),
        ("ma_5", 5, 102.0),
        ("rsi_14", 15, 99.9999999),
        ("ma_20", 20, 109.5),
        ("volume_ma20", 20, 1000.0),
        ("volume_ratio", 20, 1.0),
        (
            "volatility_20d",
            21,
            np.std([100 / close for close in RISING_CLOSES[:20]], ddof=1),
        ),
        ("ma_50", 50, 124.5),
    ],
)
def test_indicator_is_null_until_window_is_full(ramp, name, first_bar, first_value):
    assert min(bar for bar, row in ramp.items() if row[name] is not None) == first_bar
    assert ramp[first_bar][name] == pytest.approx(first_value, rel=1e-10)


def test_trend_is_bearish_until_both_moving_averages_exist(ramp):
    assert [ramp[bar].trend_signal for bar in (2, 19, 20)] == [
        "Bearish",
        "Bearish",
        "Bullish",
    ]


def test_default_bollinger_bands_use_return_volatility(ramp):
    assert ramp[20].bb_upper is None
    assert ramp[21].bb_upper == pytest.approx(110.5 + 2 * ramp[21].volatility_20d)
    assert ramp[21].bb_width == pytest.approx(4 * ramp[21].volatility_20d / 110.5)


def test_price_based_bollinger_bands_use_stddev_of_closes(spark):
    bars = index_by_bar_number(
        with_indicators(create_daily_bars(spark, RISING_CLOSES), band_basis="price")
    )
    assert bars[20].bb_lower == pytest.approx(109.5 - 2 * math.sqrt(35))
    with pytest.raises(ValueError, match="band_basis"):
        with_indicators(create_daily_bars(spark, RISING_CLOSES), band_basis="volume")


def test_flat_series_is_bearish_with_zero_volatility_and_rsi(spark):
    last_bar = index_by_bar_number(
        engineer_features(create_daily_bars(spark, [10.1] * 60))
    )[60]
    assert (last_bar.volatility_20d, last_bar.rsi_14, last_bar.bb_width) == (0, 0, 0)
    assert last_bar.trend_signal == "Bearish"


@pytest.mark.parametrize("missing", [None, math.nan, math.inf])
def test_missing_close_nulls_only_windows_containing_it(spark, missing):
    bars = index_by_bar_number(
        engineer_features(
            create_daily_bars(spark, [*RISING_CLOSES[:9], missing, *RISING_CLOSES[10:]])
        )
    )
    assert 10 not in bars and 11 not in bars
    assert [bar for bar in range(12, 17) if bars[bar].ma_5 is None] == [12, 13, 14]
    assert (bars[24].rsi_14, round(bars[25].rsi_14)) == (None, 100)


def test_zero_close_returns_nulls_without_raising(spark):
    (row,) = engineer_features(create_daily_bars(spark, [100.0, 0.0, 50.0])).collect()
    assert (row[RETURN], row.log_return, row.daily_range_pct) == (-100, None, None)


def test_numeric_overflow_returns_nulls_without_raising(spark):
    bars = create_daily_bars(
        spark, [*RISING_CLOSES, 1e308, 1e308, 1.0, 1e200], [2**63 - 1] * 64
    )
    indicator_rows = with_indicators(bars).select(*INDICATORS[:-1]).collect()
    assert all(
        value is None or math.isfinite(value) for row in indicator_rows for value in row
    )
    assert column(aggregate_weekly_bars(bars), "volume", "week_start")[-2:] == [
        None,
        2**63 - 1,
    ]


def test_forward_fill_preserves_return_after_null_close(spark):
    padded_returns = compute_padded_returns(
        create_daily_bars(spark, [100.0, None, 110.0, 121.0])
    )
    assert column(padded_returns, RETURN, "date") == pytest.approx([0, 10, 10])
    assert column(padded_returns, "was_filled", "date") == [True, False, False]


def test_mean_volume_includes_current_bar(spark):
    ratios = with_volume_ratio(
        create_daily_bars(spark, [1.0] * 20, [1000] * 19 + [2700])
    )
    assert column(ratios, "volume_ratio", "date")[-2:] == [
        None,
        pytest.approx(2700 / 1085),
    ]


def test_features_are_unaffected_by_calendar_gaps_row_order_and_other_symbols(spark):
    baseline_bars = create_daily_bars(spark, RISING_CLOSES)
    sparse_bars = baseline_bars.withColumn(
        "date", F.date_add("date", (F.col("close") ** 2).cast("int"))
    )
    mixed_bars = sparse_bars.union(
        create_daily_bars(spark, RISING_CLOSES[::-1], symbol="BBB")
    ).orderBy(F.hash("date"))
    features = engineer_features(mixed_bars).where("symbol = 'AAA'")
    assert_same_rows(
        features.drop("date"),
        engineer_features(baseline_bars).drop("date"),
        tolerance=0,
    )


def test_other_columns_pass_through(spark):
    bars = create_daily_bars(spark, RISING_CLOSES).withColumn("venue", F.lit("x"))
    assert engineer_features(bars).columns == [*bars.columns, *INDICATORS]


def test_rolling_indicators_agree_with_pandas(spark):
    rows = [
        ("AAA", day(n), *bar)
        for n, bar in enumerate(generate_random_bars(random.Random(1), 200))
    ]
    actual = (
        with_indicators(create_dataframe(spark, rows, BAR_SCHEMA))
        .toArrow()
        .sort_by("date")
        .to_pandas()
    )
    deltas = actual.close.diff()
    gains, losses = (
        series.clip(lower=0).rolling(14).mean() for series in (deltas, -deltas)
    )
    np.testing.assert_allclose(actual.ma_50, actual.close.rolling(50).mean())
    np.testing.assert_allclose(actual.volatility_20d, actual[RETURN].rolling(20).std())
    np.testing.assert_allclose(actual.rsi_14, 100 * gains / (gains + losses))
