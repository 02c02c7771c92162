"""Tests for large inputs, simulated by lowering the target bytes per task."""

from __future__ import annotations

from pathlib import Path

import pytest

from barscope.operators import partitions
from barscope.plans.market import Market
from tests.comparing import assert_same_rows, run_reference_query
from tests.plans import get_shuffles

SHARES = 10


@pytest.fixture
def market(spark, awkward_tables, monkeypatch):
    size_bytes = Path(awkward_tables, "daily_bars.parquet").stat().st_size
    monkeypatch.setattr(partitions, "BAR_BYTES_PER_TASK", size_bytes / SHARES)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return Market(session, awkward_tables)


@pytest.mark.parametrize("busy", [0, 60, 10**6])
def test_indicators_are_independent_of_hot_symbol_threshold(
    market, awkward_tables, monkeypatch, busy
):
    monkeypatch.setattr("barscope.operators.bars.BUSY_DELIVERIES", busy)
    result_df = market.market_data()
    assert get_shuffles(result_df)[0].tasks >= SHARES
    assert_same_rows(result_df, run_reference_query(awkward_tables, "market_data"))
