"""Tests that detection on a large market reads bucketed series without a shuffle."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pytest

from barscope.jobs.detection import find_anomalies, store_anomalies
from barscope.jobs.features import FeatureResult, run_feature_job
from barscope.operators import partitions
from barscope.plans.market import Market
from barscope.storage import table as table_module
from barscope.storage.versions import VERSION
from barscope.warehouse import Warehouse
from tests.comparing import assert_same_rows, run_reference_query
from tests.plans import get_shuffles


@pytest.fixture
def market(spark, awkward_tables, monkeypatch):
    """Return a market that is treated as large by lowering the target bytes per task."""
    size_bytes = Path(awkward_tables, "daily_bars.parquet").stat().st_size
    monkeypatch.setattr(partitions, "BAR_BYTES_PER_TASK", size_bytes / 3)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return Market(session, awkward_tables)


@pytest.fixture
def detect(market, monkeypatch):
    """Provide a function that runs detection as a separate job, checks it and returns its shuffles."""
    shuffles = []
    original_write = table_module.write_parquet

    def write_spy(df, *args, **kwargs):
        shuffles.append(get_shuffles(df))
        original_write(df, *args, **kwargs)

    def run_detection(root):
        warehouse = Warehouse(market.spark.newSession(), root)
        monkeypatch.setattr(table_module, "write_parquet", write_spy)
        assert store_anomalies(warehouse, market.run) > 0
        expected = find_anomalies(warehouse.market_data.read(), market.run)
        assert_same_rows(warehouse.anomalies.read(), expected, tolerance=0)
        return shuffles[-1]

    return run_detection


def test_detection_on_bucketed_series_does_not_shuffle(
    market, detect, awkward_tables, tmp_path
):
    warehouse_dir = tmp_path / "it's 100%20 ö"
    warehouse = Warehouse(market.spark, os.path.relpath(warehouse_dir))
    run_feature_job(market.source, warehouse, market.run)

    assert detect(warehouse.root) == []
    assert_same_rows(
        market.spark.table("market_data"),
        run_reference_query(awkward_tables, "market_data"),
    )
    data_files = list(warehouse_dir.glob("market_data/**/*.parquet"))
    assert (
        1
        < len(data_files)
        <= partitions.estimate_task_count(market.table("daily_bars"))
    )
    assert all(table.isTemporary for table in market.spark.catalog.listTables())


def test_detection_shuffles_series_after_merge(market, detect):
    run_feature_job(market.source, market.warehouse, market.run)
    table = market.warehouse.market_data
    month_start_bars = table.read().filter("day(date) = 1")
    table.merge(
        month_start_bars.withColumn("volume_ratio", month_start_bars.volume_ratio * 10)
    )

    series_shuffle, bar_shuffle = detect(market.warehouse.root)
    assert "flag_bb" in series_shuffle.columns and VERSION in bar_shuffle.columns


def test_large_market_without_watchlist_matches_writes_empty_table(market):
    unmatched_watchlist = market.table("watchlist").filter("symbol = 'ABSENT.NS'")
    source = replace(market.source, stand_ins={"watchlist": unmatched_watchlist})
    assert run_feature_job(source, market.warehouse, market.run) == FeatureResult(
        0, 0, 0
    )

    warehouse = Warehouse(market.spark, market.warehouse.root)
    assert warehouse.market_data.read().columns == market.market_data().columns
    assert store_anomalies(warehouse, market.run) == 0
