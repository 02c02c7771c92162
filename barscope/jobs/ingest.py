"""Ingest CSV downloads and validate delivered bars, quarantining invalid records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.jobs.concurrency import run_concurrently
from barscope.operators.downloads import downloaded_bars, get_rejected_lines
from barscope.operators.quality import VALID, validate_deliveries
from barscope.settings import Run
from barscope.sources.downloads import parse_downloads
from barscope.sources.folder import SourceFolder
from barscope.storage.scratch import materialize
from barscope.warehouse import Warehouse


@dataclass(frozen=True)
class IngestResult:
    rows_loaded: int
    symbols_loaded: int
    rows_quarantined: int


def run_ingest_job(
    source: SourceFolder, warehouse: Warehouse, run: Run
) -> IngestResult:
    """Overwrite ``downloaded_bars`` and ``quarantined_lines`` from all landed downloads."""
    bars, rejected_lines = _parse_downloads(
        source.downloads(), source.table("watchlist"), run
    )
    loaded_count, quarantined_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.downloaded_bars.replace(
            bars.repartitionByRange("symbol", "date")
        ),
        lambda: warehouse.quarantined_lines.replace(rejected_lines),
    )
    symbol_count = warehouse.downloaded_bars.read().select("symbol").distinct().count()
    return IngestResult(loaded_count, symbol_count, quarantined_count)


def merge_downloads(
    downloads: DataFrame, watchlist: DataFrame, warehouse: Warehouse, run: Run
) -> None:
    """Merge downloads into the stored tables. The merge is idempotent and order-independent."""
    bars, rejected_lines = _parse_downloads(downloads, watchlist, run)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.downloaded_bars.merge(bars),
        lambda: warehouse.quarantined_lines.merge(rejected_lines),
    )


def run_validation_job(source: SourceFolder, warehouse: Warehouse) -> dict[str, int]:
    """Split deliveries into ``accepted_bars`` and ``quarantined_bars``; count rows per verdict."""
    validated_df = validate_deliveries(
        source.table("daily_bars"), source.table("trading_calendar")
    )
    is_valid = F.col("verdict") == VALID
    # Both filters are pushed below the shuffle, so each row is shuffled once across the two writes.
    accepted_count, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.accepted_bars.replace(validated_df.filter(is_valid)),
        lambda: warehouse.quarantined_bars.replace(validated_df.filter(~is_valid)),
    )
    rejected_counts = (
        warehouse.quarantined_bars.read().groupBy("verdict").count().collect()
    )
    return {VALID: accepted_count, **dict(sorted(rejected_counts))}


def _parse_downloads(
    downloads: DataFrame, watchlist: DataFrame, run: Run
) -> tuple[DataFrame, DataFrame]:
    lines = materialize(parse_downloads(downloads))
    return downloaded_bars(
        lines, watchlist, run.start, run.last_day
    ), get_rejected_lines(lines)
