"""Tests for the CLI, run in the shared test SparkSession."""

from __future__ import annotations

import json
import shutil

import pyarrow.parquet as pq
import pytest

from barscope import cli
from barscope.jobs.audit import AuditLog
from tests.comparing import assert_same_rows, column, run_reference_query
from tests.markets import HEADER, day, evening_timestamp, write_tables

SPLIT = day(180)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_saved_models_score_bars_after_training_period(
    run, awkward_tables, warehouse, tmp_path
):
    market_data = run_reference_query(awkward_tables, "market_data")
    warehouse.market_data.replace(warehouse.spark.createDataFrame(market_data))
    path_args = ("--source", awkward_tables, "--target", warehouse.root)
    assert json.loads(run("train", *path_args, "--before", SPLIT)) == {"forests": 6}
    run(
        "score",
        "--target",
        warehouse.root,
        "--since",
        SPLIT,
        "--output",
        tmp_path / "rows",
    )
    scored = pq.read_table(tmp_path / "rows")
    holdout_dates = [date for date in market_data["date"].to_pylist() if date >= SPLIT]
    assert scored.drop_null().num_rows == len(holdout_dates)


def test_csv_files_are_ingested_as_they_land(run, awkward_tables, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    path_args = (
        "--source",
        awkward_tables,
        "--target",
        warehouse.root,
        "--landing",
        landing_dir,
    )
    for close in (2, 3):
        (landing_dir / str(close)).mkdir(parents=True)
        (landing_dir / f"{close}/ONE.NS.csv").write_text(
            f"{HEADER}\n2024-01-02,1,4,1,{close},2,5"
        )
        run("stream", "downloads", "--csv", *path_args)
        assert [row.close for row in warehouse.downloaded_bars.read().collect()] == [
            close
        ]


def test_named_queries_are_listed_with_descriptions(run):
    assert "rsi_zone_episodes         The stretches" in run("queries")


def test_named_query_is_written_as_parquet(run, awkward_tables, tmp_path):
    run(
        "query", "run_health", "--source", awkward_tables, "--output", tmp_path / "rows"
    )
    assert_same_rows(
        pq.read_table(tmp_path / "rows"),
        run_reference_query(awkward_tables, "run_health"),
    )


def test_stream_processes_existing_landing_files(
    run, awkward_tables, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(f"{awkward_tables}/daily_bars.parquet", landing_dir)
    path_args = (
        "--source",
        awkward_tables,
        "--target",
        warehouse.root,
        "--landing",
        landing_dir,
    )
    run("stream", "quote-board", *path_args)
    assert_same_rows(
        warehouse.quote_board.read(), run_reference_query(awkward_tables, "quote_board")
    )


def test_run_command_generates_alerts_from_csv_and_writes_audit_log(
    run, warehouse, tmp_path
):
    lines = [f"{day(n)},100,100,100,100,100,1000" for n in range(30)]
    (tmp_path / "csv" / "later").mkdir(parents=True)
    spike_line = f"{day(30)},100,150,100,150,150,9000"
    (tmp_path / "csv" / "AAA.csv").write_text("\n".join([HEADER, *lines, spike_line]))
    (tmp_path / "csv" / "later" / "AAA.csv").touch()
    source = write_tables(tmp_path / "raw", {"watchlist": [("AAA", None)]})
    command = ["run", "--source", source, "--target", warehouse.root, "--csv-folder"]

    run(*command, tmp_path / "csv")
    with pytest.raises(Exception, match="absent"):
        run(*command, tmp_path / "absent")
    succeeded, failed = sorted(AuditLog(warehouse).read().collect())
    assert (succeeded.status, succeeded.rows_processed, succeeded.notes) == (
        "SUCCESS",
        30,
        "1 alerts sent",
    )
    assert (failed.run_id, failed.status) == (2, "FAILED")
    assert column(warehouse.quarantined_lines.read(), "status") == ["bad_file"]
    assert "FAILED" in run(
        "sql", "--target", warehouse.root, "SELECT min(status) FROM job_runs"
    )


def test_stream_ingests_future_dated_bar_once_due_without_new_files(
    run, warehouse, tmp_path
):
    bars = [
        (n, "AAA", day(n), 1.0, 1.0, 1.0, 1.0, 5, evening_timestamp(day(0)))
        for n in range(3)
    ]
    source = write_tables(
        tmp_path / "raw", {"watchlist": [("AAA", None)], "daily_bars": bars}
    )
    path_args = [
        "--source",
        source,
        "--target",
        warehouse.root,
        "--landing",
        f"{source}/daily_*",
    ]
    for day_offset in (1, 2):
        run("stream", "market-data", *path_args, "--run-at", day(day_offset))
        assert warehouse.market_data.read().count() == day_offset
