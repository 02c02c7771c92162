"""Tests for selecting stored bars when the number of periods exceeds the broadcast limit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barscope.jobs.history import RecomputeScope
from barscope.operators import joins
from barscope.storage.shelves import BY_DAY, BY_MONTH
from tests.comparing import assert_same_rows
from tests.plans import get_shuffles


@pytest.mark.parametrize(
    ("shelving", "limit", "expected"),
    [(BY_MONTH, 5, 0), (BY_MONTH, 1, 1), (BY_DAY, 5, 0)],
)
def test_periods_over_broadcast_limit_do_not_shuffle_by_period(
    spark, monkeypatch, shelving, limit, expected
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    bars, scope = create_bars_and_read_scope(spark, shelving)
    assert (
        sum(
            "close" in shuffle.columns for shuffle in get_shuffles(scope.affected(bars))
        )
        == expected
    )
    affected_bars = scope.affected(scope.with_context(bars.repartition("symbol")))
    assert (
        sum("close" in shuffle.columns for shuffle in get_shuffles(affected_bars)) == 1
    )
    assert_same_rows(affected_bars, bars.filter("close < 10"))


def test_unbounded_series_over_broadcast_limit_are_selected_by_period(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    bars, scope = create_bars_and_read_scope(spark, BY_DAY)
    assert_same_rows(scope.with_context(bars), bars.filter("close < 20"))


def create_bars_and_read_scope(spark, partitioning):
    bars = spark.range(30).selectExpr(
        "string(id % 3) AS symbol",
        "date_from_unix_date(int(id * 40)) AS date",
        "timestamp_seconds(id * 4000) AS bar_time",
        "double(id) AS close",
    )
    periods = bars.filter("close < 20").select(
        "symbol",
        partitioning.period(partitioning.time).alias("period"),
        F.lit(1).alias("bars"),
        F.expr("close < 10 AS _affected"),
    )
    return bars, RecomputeScope(periods, partitioning)
