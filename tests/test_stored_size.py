"""Tests for the on-disk size of the stored indicators."""

from __future__ import annotations

from barscope.jobs.features import store_market_data
from barscope.operators.indicators import engineer_features
from barscope.sources.tables import OHLCV, SCHEMAS
from barscope.storage.files import get_folder_size
from barscope.storage.parquet import write_parquet
from tests.comparing import assert_same_rows
from tests.markets import create_dataframe
from tests.test_refresh import generate_deliveries


def test_market_data_is_lossless_and_smaller_than_default_parquet(
    spark, warehouse, tmp_path
):
    # Synthetic random walks, each with one null close.
    rows = [row for i in range(100) for row in generate_deliveries(f"S{i}", range(400))]
    rows = [(*row[:6], None, *row[7:]) if row[0] == 4 else row for row in rows]
    raw_bars = create_dataframe(spark, rows, SCHEMAS["daily_bars"]).coalesce(1)
    bars = raw_bars.selectExpr("symbol", "date", "symbol AS company", *OHLCV)
    expected = engineer_features(bars, fill="pad")
    baseline_path = str(tmp_path / "copy")
    write_parquet(expected, baseline_path)

    store_market_data(bars, warehouse, "padded closes", fill="pad")

    table = warehouse.market_data
    assert_same_rows(table.read(), expected, tolerance=0)
    assert get_folder_size(
        spark, table.folder.current_version()
    ) < 0.92 * get_folder_size(spark, baseline_path)
