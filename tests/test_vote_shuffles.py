"""Tests for detector shuffles when reading from stored indicators."""

from __future__ import annotations

from barscope.jobs.detection import find_anomalies
from barscope.plans.market import Market
from barscope.storage.scratch import materialize
from tests.comparing import assert_same_rows
from tests.plans import get_shuffles


def test_bollinger_bands_are_evaluated_before_shuffle(spark, awkward_tables):
    market = Market(spark, awkward_tables)
    market_data = materialize(market.market_data())
    anomalies = find_anomalies(market_data, market.run, tasks=7)
    (shuffle,) = get_shuffles(anomalies)
    assert shuffle.tasks == 7 and not {"bb_lower", "bb_upper"} & shuffle.columns
    assert_same_rows(anomalies, find_anomalies(market_data, market.run), 0)
