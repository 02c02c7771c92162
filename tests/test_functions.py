"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import UTC, date, datetime

from barscope.functions import dates, labels, numeric
from tests.markets import create_dataframe


def apply_column_function(spark, function, data_type, values):
    df = create_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(function("x")).toArrow().column(0).to_pylist()


def test_round_half_even_tolerates_floating_point_error(spark):
    values = [2.675, 2.665, 1.005 + 1e-12, -0.125, 0.1251, -0.001, None]
    rounded = apply_column_function(
        spark, lambda x: numeric.round_half_even(x, 2), "double", values
    )
    assert list(map(str, rounded)) == [
        "2.68",
        "2.66",
        "1.0",
        "-0.12",
        "0.13",
        "0.0",
        "None",
    ]


def test_signed_percent_includes_sign_and_omits_thousands_separator(spark):
    formatted = apply_column_function(
        spark, labels.signed_percent, "double", [9.1, -8.126, -0.0, 12345.6, None]
    )
    assert formatted == ["+9.10%", "-8.13%", "+0.00%", "+12345.60%", None]


def test_display_symbol_strips_only_literal_exchange_suffix(spark):
    symbols = ["LANS7.NS", "a.ns", "B.NS.NS", "C.QX"]
    display_symbols = apply_column_function(
        spark, labels.display_symbol, "string", symbols
    )
    assert display_symbols == ["LANS7", "a.ns", "B", "C.QX"]


def test_alert_message_includes_return_and_score(spark):
    schema = (
        "symbol string, date date, severity string, daily_return_pct double, anomaly_score int, "
        "anomaly_direction string"
    )
    df = create_dataframe(
        spark,
        [("A%s.NS", date(2024, 3, 1), "High", -8.126, 3, "Negative Drop")],
        schema,
    )
    assert df.select(labels.alert_message()).first()[0] == (
        "[High] A%s.NS moved -8.13% on 2024-03-01. Anomaly score: 3/5 — Negative Drop"
    )


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    raw_dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-09\n",
        "2024-02-09T1",
        "0000-01-01",
    ]
    assert apply_column_function(spark, dates.parse_iso_date, "string", raw_dates) == [
        date(2024, 2, 29),
        *[None] * 5,
    ]


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, UTC) for year in (1969, 2024)
    ]
    assert apply_column_function(spark, dates.utc_day, "timestamp", timestamps) == [
        x.date() for x in timestamps
    ]
    expected_hours = [x.replace(minute=0, second=0, microsecond=0) for x in timestamps]
    assert (
        apply_column_function(spark, dates.utc_hour, "timestamp", timestamps)
        == expected_hours
    )
