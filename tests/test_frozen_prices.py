"""Tests that frozen price detection filters to repeated closes before grouping them into runs."""

from __future__ import annotations

from barscope.operators.suspects import find_frozen_prices
from tests.comparing import column
from tests.markets import day, create_dataframe

CLOSES = [1.0, 2.0, 2.0, 2.0, 3.0, None, None, 3.0, 4.0, 4.0]


def test_unrepeated_closes_are_grouped_only_when_min_run_length_is_one(
    spark, monkeypatch
):
    rows = [("A", day(offset), close, 1) for offset, close in enumerate(CLOSES)]
    bars = create_dataframe(
        spark, rows, "symbol string, date date, close double, volume bigint"
    )
    input_row_counts = []
    original_group_by = type(bars).groupBy

    def group_by_spy(self, *keys):
        input_row_counts.append(self.count())
        return original_group_by(self, *keys)

    monkeypatch.setattr(type(bars), "groupBy", group_by_spy)
    assert column(find_frozen_prices(bars, 2), "next_return_pct", "start_date") == [
        50,
        None,
    ]
    assert column(find_frozen_prices(bars, 1), "bars", "start_date") == [1, 3, 1, 1, 2]
    assert input_row_counts == [5, 8]
