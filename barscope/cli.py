"""Command-line interface. See ``python -m barscope --help``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barscope.jobs import models
from barscope.jobs.alerts import run_alert_job
from barscope.jobs.cleaning import run_clean_detection_job
from barscope.jobs.daily import run_daily_job
from barscope.jobs.detection import run_detection_job, run_intraday_detection_job
from barscope.jobs.features import run_feature_job, run_feature_job_from_csv
from barscope.jobs.ingest import merge_downloads, run_ingest_job, run_validation_job
from barscope.jobs.refresh import refresh_anomalies, refresh_market_data
from barscope.jobs.report import run_report_job
from barscope.jobs.views import open_for_sql
from barscope.plans.catalog import discover_queries
from barscope.session import build_session
from barscope.settings import HISTORY_START, ForestSettings, Run, Thresholds, as_utc
from barscope.sources.downloads import find_empty_downloads, read_download_folder
from barscope.sources.folder import SourceFolder
from barscope.sources.tables import SCHEMAS
from barscope.storage.table import create_empty_df
from barscope.streaming import daily, intraday
from barscope.streaming.notices import announce_alerts, send_alert_notices
from barscope.streaming.runner import catch_up, landed_rows
from barscope.warehouse import Warehouse


class Invocation:
    """Builds job inputs from the parsed command-line arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    @property
    def source(self) -> SourceFolder:
        return SourceFolder(self.spark, self.args.source, self.args.csv_folder)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.target, dict(self.args.location))

    @property
    def run(self) -> Run:
        args = self.args
        return Run(
            at=args.run_at,
            start=args.start,
            end=args.end,
            thresholds=Thresholds(
                args.z_threshold, args.iqr_multiplier, args.volume_threshold
            ),
            forest=ForestSettings(contamination=args.contamination),
        )

    @property
    def monitoring(self) -> tuple[DataFrame, Warehouse, Run]:
        return self.source.table("watchlist"), self.warehouse, self.run

    @property
    def feature_job(self) -> Callable:
        args = self.args
        if not (args.from_csv or args.csv_folder):
            return partial(run_feature_job, fill=args.fill, keep_bars=args.keep_bars)
        if args.keep_bars:
            raise SystemExit("--keep-bars applies only to the main feed")
        return partial(run_feature_job_from_csv, fill=args.fill)


# Stream name -> (raw source table, job, factory for the job's arguments after the input DataFrame).
STREAMS = {
    "market-data": ("daily_bars", daily.keep_market_data, lambda it: it.monitoring),
    "anomalies": ("daily_bars", daily.keep_anomalies, lambda it: it.monitoring),
    "alert-notices": ("daily_bars", send_alert_notices, lambda it: it.monitoring),
    "quote-board": ("daily_bars", daily.keep_quote_board, lambda it: [it.warehouse]),
    "feed-lateness": (
        "daily_bars",
        daily.keep_feed_lateness,
        lambda it: [it.warehouse],
    ),
    "downloads": ("quote_files", daily.keep_downloaded_bars, lambda it: it.monitoring),
    "hourly-bars": (
        "intraday_bars",
        intraday.keep_hourly_bars,
        lambda it: [it.warehouse],
    ),
    "volume-spikes": (
        "intraday_bars",
        intraday.keep_volume_spikes,
        lambda it: [it.warehouse, it.run.thresholds.volume_ratio],
    ),
    "forest-alerts": (
        "intraday_bars",
        intraday.keep_forest_verdicts,
        lambda it: [it.warehouse, it.run.forest],
    ),
}

# Steps to run when a stream has no new files, since the watchlist or run date may have changed.
IDLE_STEPS = {
    "market-data": refresh_market_data,
    "anomalies": refresh_anomalies,
    "alert-notices": announce_alerts,
}


def run_daily(it: Invocation) -> object:
    """Run indicators, detection, report and alerts, and audit the run."""
    return run_daily_job(it.source, it.warehouse, it.run, feature_job=it.feature_job)


def ingest(it: Invocation) -> object:
    """Load CSV downloads into one table of daily bars."""
    return run_ingest_job(it.source, it.warehouse, it.run)


def validate(it: Invocation) -> object:
    """Split the raw bars into accepted and quarantined records."""
    return run_validation_job(it.source, it.warehouse)


def features(it: Invocation) -> object:
    """Overwrite market_data with the indicators for the watchlist symbols."""
    return it.feature_job(it.source, it.warehouse, it.run)


def detect(it: Invocation) -> object:
    """Rebuild the anomalies table from the stored market_data."""
    return run_detection_job(it.warehouse, it.run)


def detect_clean(it: Invocation) -> object:
    """Rebuild market_data and anomalies from validated, repaired and split-adjusted bars."""
    scored_df = run_clean_detection_job(it.source, it.warehouse, it.run)
    return {"anomalies": scored_df.filter("is_anomaly").count()}


def detect_intraday(it: Invocation) -> object:
    """Rebuild the intraday anomalies table."""
    run_intraday_detection_job(it.source, it.warehouse, it.run)
    return {"anomalies": it.warehouse.intraday_anomalies.read().count()}


def report(it: Invocation) -> object:
    """Rebuild the chart datasets and sheets."""
    return run_report_job(it.warehouse, it.args.chart_symbols)


def alerts(it: Invocation) -> object:
    """Write High and Critical alerts to this run's outbox."""
    return {"alerts_sent": run_alert_job(it.warehouse, it.run)}


def train(it: Invocation) -> object:
    """Train per-symbol isolation forests and the event classifier on market_data and save them."""
    warehouse, before = it.warehouse, it.args.before
    market_data_df = warehouse.market_data.read()
    models.train_shock_model(
        market_data_df, it.source.table("known_shocks"), warehouse, before
    )
    return {
        "forests": models.train_forests(
            market_data_df, warehouse, before, it.run.forest
        )
    }


def score(it: Invocation) -> None:
    """Score market_data from a given date with the saved isolation forests and classifier."""
    warehouse, since = it.warehouse, it.args.since
    forest_df = models.score_by_stored_forests(
        warehouse.market_data.read(), warehouse, since
    )
    scored_df = models.score_by_stored_shock_model(forest_df, warehouse, since)
    prediction_columns = ("forest_score", "cutoff", "flag_iforest", "probability")
    _write_or_show(scored_df.select("symbol", "date", *prediction_columns), it.args)


def stream(it: Invocation) -> None:
    """Incrementally update a table from the files in a landing folder."""
    table, job, get_job_args = STREAMS[it.args.name]
    if not it.args.csv:
        stream_df = landed_rows(
            it.spark, it.args.landing, table, it.args.files_per_batch
        )
    elif table == "quote_files":
        stream_df = read_download_folder(it.spark, it.args.landing, streaming=True)
    else:
        raise SystemExit("--csv applies only to the downloads stream")
    if not catch_up(job(stream_df, *get_job_args(it))) and it.args.name in IDLE_STEPS:
        IDLE_STEPS[it.args.name](
            create_empty_df(it.spark, SCHEMAS[table]), *it.monitoring
        )
    if it.args.csv:
        merge_downloads(find_empty_downloads(it.spark, it.args.landing), *it.monitoring)


def query(it: Invocation) -> None:
    """Run a named query on the raw tables."""
    _write_or_show(discover_queries()[it.args.name](it.spark, it.args.source), it.args)


def list_queries() -> None:
    """List the named queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:26}{query_fn.__doc__}")


def sql(it: Invocation) -> None:
    """Run SQL on market_data, daily_summary, symbol_stats, anomalies and job_runs."""
    open_for_sql(it.warehouse)
    _write_or_show(it.spark.sql(it.args.statement), it.args)


def superseded(it: Invocation) -> object:
    """List superseded output versions, which new readers no longer need."""
    return it.warehouse.superseded_versions()


def build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source", required=True, help="folder of the raw Parquet tables"
    )
    source.set_defaults(csv_folder=None)

    csv = argparse.ArgumentParser(add_help=False)
    csv.add_argument(
        "--csv-folder", help="folder of <symbol>.csv files, instead of quote_files"
    )

    bars = argparse.ArgumentParser(add_help=False, parents=[csv])
    bars.add_argument(
        "--from-csv", action="store_true", help="use downloads, not the main feed"
    )
    bars.add_argument(
        "--fill", choices=["pad"], help="carry missing closes forward in returns"
    )
    bars.add_argument(
        "--keep-bars", action="store_true", help="store bars for streams to go on"
    )

    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--target", required=True, help="folder under which results are stored"
    )
    target.add_argument(
        "--location",
        action="append",
        default=[],
        type=_name_and_value,
        metavar="NAME=PATH",
        help="keep one output, such as market_data, anomalies or report, somewhere else",
    )

    run = argparse.ArgumentParser(add_help=False)
    run.add_argument("--run-at", type=as_utc, help="ISO time; default: now")
    run.add_argument(
        "--start", type=date.fromisoformat, default=HISTORY_START, help="first date"
    )
    run.add_argument(
        "--end", type=date.fromisoformat, help="last date; default: day of the run"
    )
    run.add_argument("--z-threshold", type=float, default=Thresholds.zscore)
    run.add_argument("--iqr-multiplier", type=float, default=Thresholds.iqr_multiplier)
    run.add_argument("--volume-threshold", type=float, default=Thresholds.volume_ratio)
    run.add_argument(
        "--contamination", type=float, default=ForestSettings.contamination
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="write all rows to this new Parquet folder")
    output.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        "barscope", description="Anomaly detection for market bars."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_name_and_value,
        metavar="NAME=VALUE",
        help="a Spark setting, which also overrides this program's own",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable, *parents: argparse.ArgumentParser):
        summary = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("run", run_daily, source, bars, target, run)
    add_command("ingest", ingest, source, csv, target, run)
    add_command("validate", validate, source, target)
    add_command("features", features, source, bars, target, run)
    add_command("detect", detect, target, run)
    add_command("detect-clean", detect_clean, source, target, run)
    add_command("detect-intraday", detect_intraday, source, target, run)
    add_command("report", report, target).add_argument(
        "--chart-symbols",
        type=int,
        help="chart the prices of only the first so many symbols",
    )
    add_command("alerts", alerts, target, run)
    add_command("train", train, source, target, run).add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="learn from bars before this date",
    )
    add_command("score", score, target, output).add_argument(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="judge bars from this date on",
    )
    stream_parser = add_command("stream", stream, source, target, run)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which new files land"
    )
    input_group = stream_parser.add_mutually_exclusive_group()
    input_group.add_argument(
        "--files-per-batch", type=int, help="default: all that have landed"
    )
    input_group.add_argument(
        "--csv", action="store_true", help="<symbol>.csv files land, not Parquet"
    )
    add_command("query", query, source, output).add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="see the command 'queries'",
    )
    add_command("queries", list_queries)
    add_command("sql", sql, target, output).add_argument("statement")
    add_command("superseded", superseded, target)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.action is list_queries:
        list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barscope").setLevel(logging.INFO)
    spark = build_session(master=args.master, conf=dict(args.conf))
    result = args.action(Invocation(spark, args))
    if result is not None:
        print(json.dumps(asdict(result) if is_dataclass(result) else result))


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
