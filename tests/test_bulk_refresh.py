"""Tests that a large refresh gives the same result as a small one without shuffling indicators."""

from __future__ import annotations

import pytest

from barscope.jobs import refresh
from barscope.operators import joins
from barscope.sources.tables import SCHEMAS
from barscope.storage import table as table_module
from tests.markets import day, evening_timestamp, create_dataframe
from tests.plans import get_shuffles
from tests.test_refresh import RUN, generate_deliveries
from tests.warehouses import assert_matches_batch_run


@pytest.fixture
def shuffles_before_writes(monkeypatch):
    """Record the shuffles upstream of each write, keyed by table name."""
    shuffles_by_table = {}
    original_write = table_module.write_parquet

    def write_spy(df, path, *args, **kwargs):
        table_name = path.partition("/table_version=")[0].rpartition("/")[2]
        shuffles_by_table.setdefault(table_name, []).append(get_shuffles(df))
        original_write(df, path, *args, **kwargs)

    monkeypatch.setattr(table_module, "write_parquet", write_spy)
    return shuffles_by_table


def test_large_refresh_does_not_shuffle_indicators(
    spark, warehouse, monkeypatch, shuffles_before_writes
):
    monkeypatch.setattr(
        refresh, "BARS_PER_TASK", 100 / spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    first_batch = [
        row for symbol in "ABC" for row in generate_deliveries(symbol, range(40))
    ]
    null_correction = (99, "B", day(35), *[None] * 5, evening_timestamp(day(50)))
    second_batch = [
        *generate_deliveries("B", range(40, 45)),
        *generate_deliveries("C", [5], 9),
        null_correction,
    ]

    def run_refresh(rows, symbols):
        watchlist = create_dataframe(
            spark, [(symbol, None) for symbol in symbols], SCHEMAS["watchlist"]
        )
        deliveries = create_dataframe(spark, rows, SCHEMAS["daily_bars"])
        refresh.refresh_anomalies(deliveries, watchlist, warehouse, RUN)
        return watchlist

    run_refresh(first_batch, "AB")
    assert_matches_batch_run(
        warehouse, first_batch + second_batch, run_refresh(second_batch, "BC"), RUN
    )
    assert [len(shuffles) for shuffles in shuffles_before_writes["bar_store"]] == [1, 1]
    shuffles_per_write = shuffles_before_writes["market_data"]
    assert not any(
        "ma_50" in shuffle.columns
        for shuffles in shuffles_per_write
        for shuffle in shuffles
    )


def test_scoped_overwrite_returns_only_changed_rows(spark, warehouse):
    def create_prices(**values):
        return create_dataframe(
            spark, list(values.items()), "name string, price double"
        )

    prices = warehouse.table("prices", ["name"])
    prices.replace(create_prices(same=1, moved=1, gone=1, elsewhere=1))
    source_dfs = [create_prices(same=1, moved=2), create_prices(new=3)]
    changes = prices.overwrite(
        source_dfs, lambda target_df: target_df.filter("name <> 'elsewhere'")
    )
    actions = dict(changes.select("name", "action").collect())
    assert actions == {"moved": "updated", "gone": "deleted", "new": "inserted"}
    assert dict(prices.read().collect()) == {
        "same": 1,
        "moved": 2,
        "new": 3,
        "elsewhere": 1,
    }
