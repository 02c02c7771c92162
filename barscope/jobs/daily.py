"""End-to-end daily pipeline: indicators, detection, report, alerts and audit logging."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from barscope.jobs.alerts import StagedAlerts
from barscope.jobs.audit import AuditLog
from barscope.jobs.concurrency import run_concurrently
from barscope.jobs.detection import store_anomalies, store_summaries
from barscope.jobs.features import FeatureResult, run_feature_job
from barscope.jobs.report import run_report_job
from barscope.operators.run_health import FAILED, SUCCESS
from barscope.settings import Run
from barscope.sources.folder import SourceFolder
from barscope.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyResult:
    rows_processed: int
    anomalies_found: int
    alerts_sent: int
    duration_s: float


def log_stage(stage: str) -> None:
    logger.info("starting the %s stage", stage)


def run_daily_job(
    source: SourceFolder,
    warehouse: Warehouse,
    run: Run,
    before_stage: Callable[[str], None] = log_stage,
    feature_job: Callable[
        [SourceFolder, Warehouse, Run], FeatureResult
    ] = run_feature_job,
) -> DailyResult:
    """Run the four stages in order and audit the outcome. Errors are recorded and re-raised.

    Each stage publishes its output atomically and depends only on the source and stored tables, so
    a failed job is safe to rerun. The ``before_stage`` hook is called with each stage name and can
    abort the run by raising. ``feature_job`` determines the source of the bars, for example
    ``run_feature_job_from_csv`` for downloads.

    Outputs derived from the anomalies are written concurrently, but alerts are published last.
    """
    audit = AuditLog(warehouse)
    start_time = time.monotonic()
    try:
        before_stage("features")
        row_count = feature_job(source, warehouse, run).rows_stored
        before_stage("detection")
        anomaly_count = store_anomalies(warehouse, run)
        before_stage("report")
        _, _, staged_alerts = run_concurrently(
            warehouse.spark,
            partial(run_report_job, warehouse),
            partial(store_summaries, warehouse),
            partial(StagedAlerts, warehouse, run),
        )
        before_stage("alerts")
        alert_count = staged_alerts.send()
    except Exception as error:
        audit.record(
            run.at, FAILED, time.monotonic() - start_time, str(error) or repr(error)
        )
        raise
    duration = time.monotonic() - start_time
    audit.record(
        run.at,
        SUCCESS,
        duration,
        f"{alert_count} alerts sent",
        row_count,
        anomaly_count,
    )
    return DailyResult(row_count, anomaly_count, alert_count, duration)
