"""End-to-end tests for jobs on alternative inputs and for result visibility across sessions."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime

import pytest

from barscope.jobs.cleaning import run_clean_detection_job
from barscope.plans import jobs
from barscope.settings import Run
from barscope.sources.folder import SourceFolder
from tests.comparing import column, run_reference_query
from tests.markets import day, evening_timestamp, write_tables

RUN = Run(at=datetime(2025, 3, 10, 6, tzinfo=UTC))
WATCHLIST = [("AAA", "Made-up Mills")]


def make_bar(day_number, close, volume=1000, later_hours=0):
    received_at = evening_timestamp(day(day_number), later_hours)
    return (
        100 * later_hours + day_number,
        "AAA",
        day(day_number),
        *[close] * 4,
        volume,
        received_at,
    )


def test_forward_fill_keeps_null_bar_and_next_return(spark, tmp_path):
    bars = [make_bar(n, close) for n, close in enumerate([100.0, None, 110.0, 121.0])]
    folder = write_tables(tmp_path, {"daily_bars": bars, "watchlist": WATCHLIST})
    padded = jobs.feature_job_padded(spark, folder)
    assert column(padded, "daily_return_pct", "date") == pytest.approx([0, 10, 10])
    assert column(padded, "close", "date") == [None, 110, 121]
    assert column(padded, "gap_pct", "date") == [None, None, 10]
    assert column(jobs.feature_job(spark, folder), "daily_return_pct") == pytest.approx(
        [10]
    )


def test_cleaning_repairs_rejects_and_split_adjusts_bars(spark, warehouse, tmp_path):
    # A flat price of 100 with a 2-for-1 split on day 20 and one real jump on day 35.
    bars = [
        make_bar(n, 100.0, 1000) if n < 20 else make_bar(n, 50.0, 2000)
        for n in range(35)
    ]
    bars += [
        make_bar(35, 75.0, 20_000),
        *(make_bar(n, -1.0, later_hours=1) for n in (5, 6, 7)),
    ]
    backup_closes = {4: 7.0, 5: 100.0, 6: 0.0}
    backup_bars = [
        (n, str(day(n)), *[close] * 4, 1000, "AAA", None)
        for n, close in backup_closes.items()
    ]
    tables = {
        "daily_bars": bars,
        "backup_bars": backup_bars,
        "watchlist": WATCHLIST,
        "share_splits": [(1, "AAA", day(20), 2, 1)],
        "trading_calendar": [(day(n), n != 10, None) for n in range(36)],
    }
    source = SourceFolder(spark, write_tables(tmp_path / "raw", tables))
    graded_by_date = {
        row.date: row
        for row in run_clean_detection_job(source, warehouse, RUN).collect()
    }

    assert set(graded_by_date) == {day(n) for n in range(1, 36) if n not in (6, 7, 10)}
    assert [
        bar_date for bar_date, row in graded_by_date.items() if row.feed == "backup"
    ] == [day(5)]
    assert Counter(row.close for row in graded_by_date.values()) == {50: 31, 75: 1}
    (anomaly,) = warehouse.anomalies.read().collect()
    assert (anomaly.date, anomaly.severity) == (day(35), "Critical")
    assert set(
        warehouse.rejected_bars.read().select("date", "feed", "verdict").collect()
    ) == {
        *((day(n), "main", "bad_sign") for n in (5, 6, 7)),
        (day(6), "backup", "bad_sign"),
        (day(10), "main", "closed_day"),
    }


def test_sql_reader_sees_consistent_snapshot_of_each_run(spark, awkward_tables):
    result_pdf = jobs.sql_reader_job(spark, awkward_tables).toArrow().to_pandas()
    audit_columns = ["run_id", "audit_rows", "rows_processed"]
    runs = result_pdf.groupby(audit_columns, as_index=False).trading_days.sum()
    assert list(zip(runs.run_id, runs.audit_rows)) == [(12, 7), (13, 8)]
    assert runs.trading_days.tolist() == runs.rows_processed.tolist()
    first_count, second_count = runs.trading_days
    assert (
        first_count
        < second_count
        == run_reference_query(awkward_tables, "market_data").num_rows
    )


def test_csv_run_audit_row_matches_stored_data(spark, small_tables):
    (row,) = jobs.full_job_from_csv(spark, small_tables).collect()
    assert (
        row.rows_processed
        == run_reference_query(small_tables, "market_data_from_csv").num_rows
    )
    assert (row.status, row.notes) == ("SUCCESS", f"{row.outbox_rows} alerts sent")
    assert (
        row.listed_rows
        == row.anomalies_found
        >= row.rule_anomalies
        > row.rule_alerts
        > 0
    )
