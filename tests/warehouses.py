"""Test helpers for verifying warehouse contents and partition pruning."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from barscope.jobs.detection import find_anomalies
from barscope.operators.bars import get_run_bars
from barscope.operators.indicators import engineer_features
from barscope.settings import Run
from barscope.sources.tables import SCHEMAS
from barscope.storage.shelves import BUCKET, SPAN, symbol_bucket
from barscope.storage.table import Table
from barscope.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.markets import create_dataframe


def assert_matches_batch_run(
    warehouse: Warehouse, raw_bars: Sequence[tuple], watchlist: DataFrame, run: Run
) -> None:
    bars = get_run_bars(
        create_dataframe(warehouse.spark, raw_bars, SCHEMAS["daily_bars"]),
        watchlist,
        run,
    )
    assert_same_rows(warehouse.market_data.read(), engineer_features(bars), 0)
    actual = warehouse.anomalies.read()
    expected = find_anomalies(engineer_features(bars), run)
    assert not actual.isEmpty()
    assert_same_rows(actual.drop("detected_at"), expected.drop("detected_at"), 0)


def corrupt_other_partitions(table: Table, symbol: str, spans: Collection[date]) -> int:
    """Corrupt Parquet files outside the symbol's partitions for `spans` so that reading them fails.

    Return the number of corrupted files.
    """
    (bucket,) = (
        create_dataframe(table.spark, [(symbol,)], "symbol string")
        .select(symbol_bucket())
        .first()
    )
    preserved_partitions = {(f"{SPAN}={span}", f"{BUCKET}={bucket}") for span in spans}
    paths = Path(table.folder.path).rglob("*.parquet")
    paths_to_corrupt = [
        path for path in paths if path.parts[-3:-1] not in preserved_partitions
    ]
    for path in paths_to_corrupt:
        path.write_bytes(b"corrupted on purpose")
    return len(paths_to_corrupt)
