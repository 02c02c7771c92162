"""Tests for filtering bars by a watchlist that is too large to broadcast."""

from __future__ import annotations

import pytest

from barscope.operators import partitions
from barscope.operators.bars import get_run_bars
from barscope.operators.indicators import engineer_features
from barscope.sources.tables import SCHEMAS
from barscope.storage.scratch import materialize
from tests.markets import create_dataframe
from tests.plans import count_shuffled_rows
from tests.test_refresh import RUN, generate_deliveries


@pytest.fixture
def listed_bars(spark, monkeypatch):
    """Return 10 bars each for the 5 of 50 symbols on the watchlist; the fifth has a null close."""
    monkeypatch.setattr(partitions, "BAR_BYTES_PER_TASK", 2000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [row for i in range(50) for row in generate_deliveries(f"S{i}", range(10))]
    rows = [(*row[:6], None, *row[7:]) if row[0] == 4 else row for row in rows]
    watchlist = create_dataframe(
        session, [(f"S{i}", None) for i in range(5)], SCHEMAS["watchlist"]
    )
    return get_run_bars(
        materialize(create_dataframe(session, rows, SCHEMAS["daily_bars"])),
        watchlist,
        RUN,
    )


def test_non_watchlist_symbols_are_filtered_before_shuffle(listed_bars):
    assert count_shuffled_rows(listed_bars, "close") == listed_bars.count() == 50


def test_forward_fill_shuffles_no_additional_bars(listed_bars):
    filled_df = engineer_features(listed_bars, fill="pad")
    assert count_shuffled_rows(filled_df, "close") == 50
    assert filled_df.count() == 45 and filled_df.filter("close IS NULL").count() == 5
