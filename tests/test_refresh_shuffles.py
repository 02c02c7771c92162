"""Test that late-arriving bars shuffle only relevant rows, even when many partitions are read."""

from __future__ import annotations

import pytest

from barscope.jobs.history import History
from barscope.operators import joins
from barscope.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.markets import create_dataframe
from tests.plans import count_shuffled_rows
from tests.test_refresh import generate_deliveries


@pytest.mark.parametrize("broadcast_rows", [20, 1000])
def test_late_bars_shuffle_only_stored_bars_in_affected_months(
    spark, warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    initial_rows = [
        row for i in range(40) for row in generate_deliveries(f"S{i}", range(360))
    ]
    late_rows = [
        row for i in range(40) for row in generate_deliveries(f"S{i}", [9 * i], 9)
    ]
    history = History.daily(warehouse)
    history.bars.merge(create_dataframe(spark, initial_rows, SCHEMAS["daily_bars"]))
    merged_df = history.bars.merge(
        create_dataframe(spark, late_rows, SCHEMAS["daily_bars"])
    )

    months_df = merged_df.selectExpr("symbol", "trunc(date, 'month') AS month")
    stored_df = history.bars.read().selectExpr("*", "trunc(date, 'month') AS month")
    expected = (
        stored_df.join(months_df, ["symbol", "month"])
        .select(*merged_df.columns)
        .toArrow()
    )
    assert_same_rows(history.alongside(merged_df), expected, 0)
    assert (
        len(expected)
        < count_shuffled_rows(history.alongside(merged_df), "close")
        < 1.2 * len(expected)
    )


@pytest.mark.parametrize("words", [1, 7, 1000])
def test_saturated_bloom_filter_does_not_drop_or_duplicate_matches(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", words)
    df = spark.range(3000).selectExpr("id", "nullif(string(id % 1500), '0') AS symbol")
    lookup_df = df.filter("id % 3 = 0")
    assert_same_rows(
        joins.apply_bloom_filter(df, lookup_df, ["symbol"]).filter("id % 3 = 0"),
        lookup_df,
    )
