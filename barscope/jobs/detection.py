"""Run the five-detector voting ensemble and store the anomalies."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from barscope.jobs.batch_runs import record_batch_run
from barscope.jobs.concurrency import run_concurrently
from barscope.operators.bars import BAR_KEY, deduplicate_ticks
from barscope.operators.ensemble import (
    ANOMALY_RECORD_COLUMNS,
    RULE_FLAGS,
    RULE_INPUTS,
    build_anomaly_records,
    count_true_flags,
    detect_anomalies,
)
from barscope.operators.indicators import engineer_features
from barscope.operators.partitions import estimate_task_count
from barscope.operators.reports import (
    count_anomalies_by_symbol,
    get_critical_anomalies,
    severity_counts,
)
from barscope.operators.series import DAILY, INTRADAY
from barscope.settings import Run
from barscope.sources.folder import SourceFolder
from barscope.sources.tables import OHLCV
from barscope.storage.scratch import materialize
from barscope.warehouse import Warehouse


@dataclass(frozen=True)
class DetectionResult:
    anomalies: int
    symbols_with_anomalies: int
    critical_anomalies: int


def find_anomalies(
    market_data_df: DataFrame, run: Run, tasks: int | None = None
) -> DataFrame:
    """Build the ``anomalies`` table rows for the symbols in ``market_data_df``."""
    scored_df = detect_anomalies(
        market_data_df, DAILY, run.thresholds, run.forest, ANOMALY_RECORD_COLUMNS, tasks
    )
    return build_anomaly_records(scored_df, run.at)


def run_detection_job(warehouse: Warehouse, run: Run) -> DetectionResult:
    """Overwrite ``anomalies`` from the stored ``market_data``, even if none are found."""
    record_batch_run(warehouse)
    anomaly_count = store_anomalies(warehouse, run)
    return DetectionResult(anomaly_count, *store_summaries(warehouse))


def store_anomalies(warehouse: Warehouse, run: Run) -> int:
    """Overwrite ``anomalies`` and return the row count. Only unbucketed input is repartitioned."""
    market_data_df = warehouse.market_data.read_bucketed()
    tasks = None
    if market_data_df is None:
        market_data_df = warehouse.market_data.read()
        tasks = estimate_task_count(market_data_df, wide=True)
    return warehouse.anomalies.replace(find_anomalies(market_data_df, run, tasks))


def store_summaries(warehouse: Warehouse) -> tuple[int, int]:
    """Overwrite the ``anomaly_counts``, ``severity_counts`` and ``critical_anomalies`` tables.

    Returns the number of symbols with anomalies and the number of critical anomalies.
    """
    anomalies_df = warehouse.anomalies.read()

    def write_table(name: str, key_columns: list[str], df: DataFrame) -> int:
        return warehouse.table(name, key_columns).replace(df)

    symbol_count, _, critical_count = run_concurrently(
        warehouse.spark,
        partial(
            write_table,
            "anomaly_counts",
            ["symbol"],
            count_anomalies_by_symbol(anomalies_df),
        ),
        partial(
            write_table,
            "severity_counts",
            ["symbol", "severity"],
            severity_counts(anomalies_df),
        ),
        partial(
            write_table,
            "critical_anomalies",
            BAR_KEY,
            get_critical_anomalies(anomalies_df),
        ),
    )
    return symbol_count, critical_count


def run_intraday_detection_job(
    source: SourceFolder, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Score every intraday bar, overwrite ``intraday_anomalies`` and return all scored bars.

    No step needs a whole series in one task, so the job tolerates heavy skew toward one symbol.
    """
    features_df = engineer_features(
        deduplicate_ticks(source.table("intraday_bars"), OHLCV), INTRADAY
    )
    columns = dict.fromkeys(
        [*INTRADAY.keys, *INTRADAY.order, *RULE_INPUTS, *run.forest.features]
    )
    input_df = materialize(features_df.select(*columns))
    scored_df = detect_anomalies(
        input_df, INTRADAY, run.thresholds, run.forest, keep=["close"]
    )
    scored_df = scored_df.withColumn("rule_score", count_true_flags(RULE_FLAGS))
    warehouse.intraday_anomalies.replace(
        scored_df.filter("is_anomaly").drop("is_anomaly")
    )
    return scored_df
