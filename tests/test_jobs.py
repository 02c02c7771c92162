"""Tests for batch job outputs, metrics, failure handling and recovery."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barscope.jobs.alerts import read_alerts, run_alert_job
from barscope.jobs.audit import AuditLog
from barscope.jobs.daily import run_daily_job
from barscope.jobs.detection import run_detection_job
from barscope.jobs.features import run_feature_job
from barscope.jobs.ingest import run_ingest_job, run_validation_job
from barscope.jobs.refresh import refresh_market_data, upsert_bars
from barscope.jobs.report import run_report_job
from barscope.operators.ensemble import RULE_FLAGS
from barscope.operators.reports import (
    anomaly_listing,
    return_sigma_bands,
)
from barscope.plans import detectors, jobs
from barscope.settings import Run
from barscope.sources.folder import SourceFolder
from barscope.storage.table import MissingTableError
from barscope.warehouse import Warehouse
from tests.comparing import assert_same_rows, column, run_reference_query

RUN = Run(at=datetime(2025, 3, 10, 6, tzinfo=UTC))


@pytest.fixture(scope="module")
def source(spark, awkward_tables):
    return SourceFolder(spark, awkward_tables)


@pytest.fixture(scope="module")
def finished(spark, source, tmp_path_factory):
    """Run the daily job once without interruption and return its outputs as a baseline."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("finished")))
    result = run_daily_job(source, warehouse, RUN)
    return SimpleNamespace(
        warehouse=warehouse, result=result, anomalies=warehouse.anomalies.read()
    )


def test_isolation_forest_adds_at_most_one_vote_to_rule_score(finished, awkward_tables):
    votes = (
        run_reference_query(awkward_tables, "rule_votes")
        .to_pandas()
        .set_index(["symbol", "date"])
    )
    stored = finished.anomalies.toArrow().to_pandas().set_index(["symbol", "date"])
    matched_votes = votes.loc[stored.index]
    assert set(votes.index[votes.is_anomaly]) < set(stored.index)
    assert stored.anomaly_score.min() == 2 and set(stored.detected_at) == {RUN.at}
    assert (
        stored.anomaly_score == matched_votes.anomaly_score + stored.flag_iforest
    ).all()
    shared_columns = [*RULE_FLAGS, "company", "close", "anomaly_direction"]
    assert stored[shared_columns].equals(matched_votes[shared_columns])
    flag_counts = stored.groupby("symbol").flag_iforest.sum()
    max_flags = np.ceil(0.04 * votes.groupby("symbol").size())
    assert (flag_counts <= max_flags[flag_counts.index]).all()


def test_outbox_contains_json_alerts_sorted_by_descending_score(finished):
    files = sorted(
        Path(finished.warehouse.outbox(RUN.at).current_version()).glob("*.json")
    )
    alerts = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    assert (
        len(alerts)
        == finished.anomalies.where("severity IN ('High', 'Critical')").count()
        > 0
    )
    scores = [alert["score"] for alert in alerts]
    assert scores == sorted(scores, reverse=True)
    for alert in alerts:
        assert len(alert) == 9 and alert["timestamp"] == "2025-03-10T06:00:00"
        assert (
            f"moved {alert['return_%']:+.2f}% on {alert['date']}." in alert["message"]
        )


def test_first_run_creates_audit_table(finished, awkward_tables):
    (row,) = AuditLog(finished.warehouse).read().toArrow().to_pylist()
    assert row.pop("duration_s") > 0
    assert row == {
        "run_id": 1,
        "run_at": RUN.at,
        "status": "SUCCESS",
        "rows_processed": run_reference_query(awkward_tables, "market_data").num_rows,
        "anomalies_found": finished.anomalies.count(),
        "notes": f"{read_alerts(finished.warehouse, RUN).count()} alerts sent",
    }


def test_no_alerts_are_sent_when_report_fails(source, warehouse, monkeypatch):
    monkeypatch.setattr("barscope.jobs.daily.run_report_job", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_daily_job(source, warehouse, RUN)
    assert warehouse.anomalies.exists() and read_alerts(warehouse, RUN).isEmpty()


def test_failures_are_audited_and_restart_matches_uninterrupted_run(
    spark, source, warehouse, finished
):
    def fail_before_detection(stage):
        if stage == "detection":
            raise TimeoutError

    audit_log = AuditLog(warehouse)
    expected_count = finished.result.rows_processed
    for _ in range(2):
        audit_log.adopt(source.table("job_runs"))
    with pytest.raises(TimeoutError):
        run_daily_job(source, warehouse, RUN, fail_before_detection)
    with pytest.raises(AnalysisException):
        run_daily_job(SourceFolder(spark, f"{source.path}/absent"), warehouse, RUN)
    assert warehouse.market_data.read().count() == expected_count
    assert not warehouse.anomalies.exists() and read_alerts(warehouse, RUN).isEmpty()

    run_daily_job(source, warehouse, RUN)
    assert_same_rows(warehouse.anomalies.read(), finished.anomalies, tolerance=0)
    new_runs_df = audit_log.read().where("run_id > 11")
    assert audit_log.read().count() == 9 and all(column(new_runs_df, "notes"))
    assert sorted(
        new_runs_df.select("run_id", "status", "rows_processed").collect()
    ) == [
        (12, "FAILED", 0),
        (13, "FAILED", 0),
        (14, "SUCCESS", expected_count),
    ]


def test_rerun_overwrites_tables_and_resends_all_alerts(
    spark, awkward_tables, finished
):
    first, second = sorted(jobs.daily_rerun_job(spark, awkward_tables).collect())
    for row in (first, second):
        assert (row.rows_processed, row.anomalies_found) == (
            row.market_data_rows,
            row.anomaly_rows,
        )
        assert row.notes == f"{row.outbox_rows} alerts sent"
    assert (first.run_id, second.run_id) == (12, 13)
    assert (
        first.rows_processed < second.rows_processed == finished.result.rows_processed
    )
    assert second.outbox_rows == finished.result.alerts_sent


@pytest.mark.parametrize("query", [jobs.detection_job])
def test_named_queries_return_stored_anomalies(spark, awkward_tables, finished, query):
    assert_same_rows(query(spark, awkward_tables), finished.anomalies, tolerance=0)


def test_scoring_all_bars_flags_exactly_the_stored_anomalies(
    spark, awkward_tables, finished
):
    scored = detectors.detect_anomalies(spark, awkward_tables).toArrow()
    assert scored.drop_null().num_rows == finished.result.rows_processed
    anomalies = scored.filter(scored["is_anomaly"]).drop_columns("is_anomaly")
    assert_same_rows(
        anomalies, finished.anomalies.select(*anomalies.column_names), tolerance=0
    )


def test_alert_query_returns_one_alert_per_severe_anomaly(
    spark, awkward_tables, finished
):
    alerts = (
        jobs.alert_job(spark, awkward_tables)
        .select("symbol", "date", "score")
        .collect()
    )
    severe_rows = [
        row for row in finished.anomalies.collect() if row.anomaly_score >= 3
    ]
    expected = [
        (row.symbol, str(row.date), f"{row.anomaly_score}/5") for row in severe_rows
    ]
    assert sorted(alerts) == sorted(expected)


def test_full_job_appends_one_audit_row(spark, source, finished):
    audit_df = jobs.full_job(spark, source.path)
    assert_same_rows(
        audit_df.where("run_id <> 12"), source.table("job_runs").drop("duration_s")
    )
    anomaly_counts = column(audit_df.where("run_id = 12"), "anomalies_found")
    assert anomaly_counts == [finished.result.anomalies_found]


def test_missing_input_table_fails_detection_job_but_not_alert_job(warehouse):
    with pytest.raises(MissingTableError):
        run_detection_job(warehouse, RUN)
    assert run_alert_job(warehouse, RUN) == 0


def test_feature_job_reports_input_and_output_counts(source, warehouse, awkward_tables):
    result = run_feature_job(source, warehouse, RUN)
    bars = run_reference_query(awkward_tables, "monitored_bars")
    assert (result.rows_read, result.symbols_read) == (
        bars.num_rows,
        len(bars["symbol"].unique()),
    )
    assert result.rows_stored == warehouse.market_data.read().count() < result.rows_read


def test_ingest_stores_sorted_bars_and_quarantines_invalid_lines(
    source, warehouse, awkward_tables
):
    result = run_ingest_job(source, warehouse, RUN)
    bars = run_reference_query(awkward_tables, "ingested_bars")
    assert (result.rows_loaded, result.symbols_loaded) == (bars.num_rows, 2)
    stored = pq.read_table(warehouse.downloaded_bars.folder.current_version())
    assert stored.equals(
        stored.sort_by([("symbol", "ascending"), ("date", "ascending")])
    )

    rejects = warehouse.quarantined_lines.read().collect()
    statuses = run_reference_query(awkward_tables, "scan_ohlcv_csv")[
        "status"
    ].to_pylist()
    assert (
        len(rejects) == result.rows_quarantined == len(statuses) - statuses.count("ok")
    )
    assert ("2024-06-10,1,2", "wrong number of fields") in {
        (r.text, r.reason) for r in rejects
    }


def test_validation_counts_verdicts_and_quarantines_rows_intact(
    source, warehouse, awkward_tables
):
    expected = Counter(
        run_reference_query(awkward_tables, "validate_bars")["verdict"].to_pylist()
    )
    assert run_validation_job(source, warehouse) == expected and len(expected) == 7
    rejects_df = warehouse.quarantined_bars.read().drop("verdict", "copies")
    assert rejects_df.subtract(source.table("daily_bars")).isEmpty()


def test_incremental_refresh_matches_full_run_and_is_idempotent(
    source, warehouse, finished
):
    deliveries = source.table("daily_bars")
    watchlist = source.table("watchlist")
    in_second_batch = F.col("received_at") >= datetime(2025, 2, 1, tzinfo=UTC)

    def refresh(batch_df):
        return set(
            column(refresh_market_data(batch_df, watchlist, warehouse, RUN), "action")
        )

    assert refresh(deliveries.where(~in_second_batch)) == {"inserted"}
    assert refresh(deliveries.where(in_second_batch)) == {
        "inserted",
        "updated",
        "deleted",
    }
    assert refresh(deliveries.where(in_second_batch)) == set()
    assert_same_rows(
        warehouse.market_data.read(), finished.warehouse.market_data.read(), 0
    )
    assert set(
        column(upsert_bars(deliveries.where(~in_second_batch), warehouse), "action")
    ) == {"kept"}


def test_run_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="before its start"):
        Run(start=date(2024, 2, 1), end=date(2024, 1, 31))
