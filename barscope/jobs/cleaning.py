"""Detect anomalies in the price history after resolving data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.jobs.detection import store_summaries
from barscope.jobs.features import store_market_data
from barscope.operators.bars import (
    BAR_KEY,
    filter_between_dates,
    get_current_series,
    filter_by_watchlist,
    filter_run_deliveries,
)
from barscope.operators.changes import get_latest_per_key
from barscope.operators.ensemble import (
    ANOMALY_RECORD_COLUMNS,
    build_anomaly_records,
    detect_anomalies,
)
from barscope.operators.feeds import BACKUP, MAIN, get_current_backup_bars
from barscope.operators.partitions import estimate_task_count
from barscope.operators.quality import VALID, with_validation_verdict
from barscope.operators.series import DAILY
from barscope.operators.splits import adjust_for_splits, get_effective_splits
from barscope.settings import Run
from barscope.sources.folder import SourceFolder
from barscope.sources.tables import OHLCV
from barscope.storage.scratch import materialize
from barscope.warehouse import Warehouse


def run_clean_detection_job(
    source: SourceFolder, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Rebuild ``market_data`` and ``anomalies`` from cleaned bars and return all scored bars.

    Each symbol and date uses the current main-feed bar if valid, falls back to the current backup
    bar, and is dropped if neither is valid. Invalid bars are written to ``rejected_bars``. The
    selected bars are split-adjusted.
    """
    checked_df = materialize(
        with_validation_verdict(
            _union_feeds(source, run), source.table("trading_calendar")
        )
    )
    is_valid = F.col("verdict") == VALID
    warehouse.rejected_bars.replace(checked_df.filter(~is_valid).drop("company"))

    valid_df = checked_df.filter(is_valid).withColumn("_is_main", F.col("feed") == MAIN)
    deduped_df = get_latest_per_key(
        valid_df.repartition(estimate_task_count(checked_df), "symbol"),
        BAR_KEY,
        ["_is_main"],
    )
    splits_df = get_effective_splits(source.table("share_splits"))
    adjusted_df = adjust_for_splits(deduped_df, splits_df, keep=["company", "feed"])
    store_market_data(adjusted_df, warehouse, "cleaned bars")

    market_data_df = warehouse.market_data.read()
    keep_columns = [*ANOMALY_RECORD_COLUMNS, "feed"]
    tasks = estimate_task_count(market_data_df, wide=True)
    votes_df = detect_anomalies(
        market_data_df, DAILY, run.thresholds, run.forest, keep_columns, tasks
    )
    scored_df = materialize(
        votes_df.drop(*set(run.forest.features) - set(keep_columns))
    )
    warehouse.anomalies.replace(build_anomaly_records(scored_df, run.at))
    store_summaries(warehouse)
    return scored_df


def _union_feeds(source: SourceFolder, run: Run) -> DataFrame:
    """Union the current main and backup bars for the watchlist symbols.

    Backup bars have no ``received_at``, so they are never rejected as dated after their arrival.
    """
    main_df = get_current_series(filter_run_deliveries(source.table("daily_bars"), run))
    backup_df = get_current_backup_bars(source.table("backup_bars"))
    backup_df = filter_between_dates(backup_df, run.start, run.last_day)
    main_df = main_df.select(*BAR_KEY, F.lit(MAIN).alias("feed"), *OHLCV, "received_at")
    backup_df = backup_df.select(*BAR_KEY, F.lit(BACKUP).alias("feed"), *OHLCV)
    # Filter before the union; afterwards, a large watchlist would reshuffle the main feed.
    watchlist_df = source.table("watchlist")
    main_df = filter_by_watchlist(main_df, watchlist_df)
    backup_df = filter_by_watchlist(backup_df, watchlist_df)
    return main_df.unionByName(backup_df, allowMissingColumns=True)
