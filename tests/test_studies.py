"""Tests for the analyses, using synthetic series whose results can be calculated by hand."""

from __future__ import annotations

import math

import pytest

from barscope.operators.indicators import with_indicators
from barscope.operators.suspects import find_bad_prints
from barscope.plans import detectors, studies
from tests.comparing import column
from tests.markets import day, evening_timestamp, create_daily_bars, write_tables


def make_deliveries(
    symbol: str, closes: dict[int, float], high_volume_days=()
) -> list[tuple]:
    return [
        (
            n,
            symbol,
            day(n),
            *[close] * 4,
            9000 if n in high_volume_days else 1000,
            evening_timestamp(day(n)),
        )
        for n, close in closes.items()
    ]


def write_market_tables(folder, bars: list[tuple], **extra_tables) -> str:
    watchlist = [(symbol, None) for symbol in {bar[1] for bar in bars}]
    calendar = [(day(n), True, None) for n in range(300)]
    tables = {"daily_bars": bars, "watchlist": watchlist, "trading_calendar": calendar}
    return write_tables(folder, tables | extra_tables)


@pytest.mark.parametrize(
    ("closes", "bad_days"),
    [
        ([100, 1000, 101], [1]),
        ([100, 10, None, 99], [1]),
        ([100, 1000, 10], []),
        ([100, 1000, 1000], []),
        ([100, 1000, 100, 1000, 100], [1, 3]),
    ],
)
def test_bad_prints_are_outliers_that_revert_at_next_close(spark, closes, bad_days):
    assert column(
        find_bad_prints(create_daily_bars(spark, closes)), "date", "date"
    ) == list(map(day, bad_days))


def test_rsi_overflow_does_not_produce_nan(spark):
    rsi_values = column(
        with_indicators(create_daily_bars(spark, [1e308, -1e308] * 9)), "rsi_14"
    )
    assert not any(value is not None and math.isnan(value) for value in rsi_values)


def test_triage_classifies_all_five_causes(spark, tmp_path):
    def make_jump_bars(
        symbol, jump_day, factor=1.5, noise=0.1, missing_days=(), revert_day=60
    ):
        """Build bars priced near 100 with a high-volume jump that triggers all four rules."""
        closes = {
            n: (100 + n % 2 * noise) * (factor if jump_day <= n < revert_day else 1)
            for n in range(60)
        }
        return make_deliveries(
            symbol,
            {n: c for n, c in closes.items() if n not in missing_days},
            [jump_day],
        )

    bars = [
        *make_jump_bars("TYPO", 30, factor=10, revert_day=31),
        *make_jump_bars("SPLIT", 33, factor=0.5),
        *make_jump_bars("GAP", 36, missing_days=[35]),
        *make_jump_bars("FROZEN", 39, noise=0),
        *make_jump_bars("NEWS", 42),
        *(bar for symbol in ("M1", "M2", "M3") for bar in make_jump_bars(symbol, 45)),
    ]
    folder = write_market_tables(
        tmp_path, bars, share_splits=[(1, "SPLIT", day(33), 2, 1)]
    )
    triaged = studies.anomaly_triage(spark, folder).filter("anomaly_score = 4")
    assert set(triaged.select("symbol", "date", "cause").collect()) == {
        ("TYPO", day(30), "bad_price"),
        ("SPLIT", day(33), "split"),
        ("GAP", day(36), "stale_price"),
        ("FROZEN", day(39), "stale_price"),
        ("NEWS", day(42), "own_event"),
        *((symbol, day(45), "market_wide") for symbol in ("M1", "M2", "M3")),
    }


def test_gradual_decline_is_flagged_weekly_but_not_daily(spark, tmp_path):
    # The price oscillates by 2% a day for 30 weeks, ending each at 100, then falls for a full week.
    monday = -day(0).weekday() % 7
    closes = {monday + n: 102.0 if n % 7 % 2 else 100.0 for n in range(210)}
    closes |= {monday + 210 + n: 100 * 0.98 ** (n + 1) for n in range(7)}
    folder = write_market_tables(tmp_path, make_deliveries("AAA", closes))
    assert detectors.rule_votes(spark, folder).filter("anomaly_score >= 2").isEmpty()
    (week,) = detectors.weekly_anomalies(spark, folder).collect()
    assert (week.week_start, week.anomaly_score, week.severity) == (
        day(monday + 210),
        3,
        "High",
    )
    assert week.return_pct == pytest.approx(100 * (0.98**7 - 1))


def test_high_priced_stock_breaches_only_default_bands(spark, tmp_path):
    # Closes are 5 from their mean. The band half-width is about 2 by default and 10 for standard bands.
    folder = write_market_tables(
        tmp_path, make_deliveries("AAA", {n: 1000.0 + n % 2 * 10 for n in range(50)})
    )
    severity_transitions = sorted(
        row[:3] for row in studies.band_basis_comparison(spark, folder).collect()
    )
    assert severity_transitions == [("Normal", "Normal", 19), ("Watch", "Normal", 30)]
