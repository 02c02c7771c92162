"""Build the ``market_data`` table of bars and indicators for the watchlist symbols."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barscope.jobs.batch_runs import RETAINED_BARS_ORIGIN, record_batch_run
from barscope.jobs.concurrency import run_concurrently
from barscope.jobs.ingest import run_ingest_job
from barscope.jobs.refresh import store_deliveries
from barscope.jobs.views import register_views
from barscope.operators.bars import (
    filter_by_arrival_cutoff,
    get_run_bars,
    estimate_series_tasks,
)
from barscope.operators.downloads import DOWNLOAD_ORDER
from barscope.operators.indicators import Fill, drop_null_returns, with_indicators
from barscope.operators.series import DAILY
from barscope.settings import Run
from barscope.sources.folder import SourceFolder
from barscope.warehouse import Warehouse


@dataclass(frozen=True)
class FeatureResult:
    rows_read: int
    symbols_read: int
    rows_stored: int


def run_feature_job(
    source: SourceFolder,
    warehouse: Warehouse,
    run: Run,
    fill: Fill = None,
    keep_bars: bool = False,
) -> FeatureResult:
    """Rebuild ``market_data`` from the main feed.

    With ``keep_bars``, the raw bars are also upserted into ``bar_store`` so that an incremental
    refresh can resume from them. If that table already exists, it is always kept in sync.
    """
    readers = (partial(source.table, name) for name in ("daily_bars", "watchlist"))
    raw_bars_df, watchlist_df = run_concurrently(source.spark, *readers)
    tasks = estimate_series_tasks(raw_bars_df)
    bars_df = get_run_bars(raw_bars_df, watchlist_df, run, tasks)
    origin = "the main feed"
    if keep_bars or warehouse.bar_store.exists():
        # Write the marker first so these bars are not missed if the job fails after storing them.
        record_batch_run(warehouse)
        store_deliveries(filter_by_arrival_cutoff(raw_bars_df, run), warehouse)
        origin = RETAINED_BARS_ORIGIN
    return store_market_data(
        bars_df, warehouse, "padded closes" if fill else origin, fill, tasks
    )


def run_feature_job_from_csv(
    source: SourceFolder, warehouse: Warehouse, run: Run, fill: Fill = None
) -> FeatureResult:
    """Ingest the CSV downloads and rebuild ``market_data`` from them, keeping ``adj_close``."""
    run_ingest_job(source, warehouse, run)
    bars_df = warehouse.downloaded_bars.read().drop(*DOWNLOAD_ORDER)
    return store_market_data(bars_df, warehouse, "downloads", fill)


def store_market_data(
    bars_df: DataFrame,
    warehouse: Warehouse,
    origin: str,
    fill: Fill = None,
    tasks: int | None = None,
) -> FeatureResult:
    """Compute indicators, overwrite ``market_data`` and refresh the views.

    ``bars_df`` must be unique per symbol and date. Counts are observed during the write, so the
    bars are computed only once. If they are partitioned by symbol into a known number of ``tasks``,
    they are written with that many buckets, which avoids a shuffle during detection.
    """
    observation = Observation()
    flagged_df = bars_df.withColumn("_is_first", F.row_number().over(DAILY.window) == 1)
    indicators_df = (
        with_indicators(flagged_df, fill=fill)
        .observe(
            observation,
            F.count("*").alias("rows"),
            F.count_if("_is_first").alias("symbols"),
        )
        .drop("_is_first")
    )
    record_batch_run(warehouse, origin)
    output_df = drop_null_returns(indicators_df)
    rows_stored = warehouse.market_data.replace(output_df, spread=False, buckets=tasks)
    register_views(warehouse)
    return FeatureResult(
        observation.get["rows"], observation.get["symbols"], rows_stored
    )
