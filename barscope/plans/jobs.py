"""Queries that run batch jobs on the raw tables and return their stored output."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.functions.numeric import TOLERANCE
from barscope.jobs.alerts import read_alerts, run_alert_job
from barscope.jobs.audit import AuditLog
from barscope.jobs.cleaning import run_clean_detection_job
from barscope.jobs.daily import run_daily_job
from barscope.jobs.detection import run_detection_job
from barscope.jobs.features import run_feature_job, run_feature_job_from_csv
from barscope.jobs.ingest import run_ingest_job
from barscope.jobs.refresh import refresh_market_data, store_deliveries, upsert_bars
from barscope.jobs.report import read_report, run_report_job
from barscope.jobs.views import open_for_sql, refresh_views
from barscope.operators.bars import BAR_KEY, filter_by_watchlist
from barscope.operators.changes import ACTION
from barscope.operators.downloads import DOWNLOAD_ORDER
from barscope.operators.ensemble import (
    ALERT_VOTES,
    ANOMALY_VOTES,
    RULE_FLAGS,
    count_true_flags,
)
from barscope.operators.indicators import RETURN
from barscope.plans.market import Market
from barscope.settings import Run
from barscope.sources.tables import OHLCV
from barscope.storage.scratch import create_scratch_folder
from barscope.warehouse import Warehouse

SYMBOL_OVERVIEW_SQL = """
SELECT (SELECT max(run_id) FROM job_runs) AS run_id,
       symbol,
       (SELECT max_by(rows_processed, run_id) FROM job_runs) AS rows_processed,
       (SELECT count(*) FROM job_runs) AS audit_rows,
       trading_days, last_date, last_close, coalesce(anomaly_rows, 0) AS anomaly_rows
FROM symbol_stats
JOIN (
    SELECT symbol, max(date) AS last_date, max_by(close, date) AS last_close
    FROM daily_summary GROUP BY symbol
) USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS anomaly_rows FROM anomalies GROUP BY symbol) USING (symbol)
"""


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily bars for monitored symbols from overlapping CSV downloads."""
    market = Market(spark, data_dir)
    run_ingest_job(market.source, market.warehouse, market.run)
    return market.warehouse.downloaded_bars.read().drop(*DOWNLOAD_ORDER)


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``market_data`` table: current bars for monitored symbols with 15 indicators."""
    return prepare_market_with_features(spark, data_dir).warehouse.market_data.read()


def feature_job_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``market_data`` with returns from forward-filled closes to avoid dropping rows."""
    market = Market(spark, data_dir)
    run_feature_job(market.source, market.warehouse, market.run, fill="pad")
    return market.warehouse.market_data.read()


def feature_job_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``market_data`` from the CSV downloads, preserving the adjusted close."""
    market = Market(spark, data_dir)
    run_feature_job_from_csv(market.source, market.warehouse, market.run)
    return market.warehouse.market_data.read()


def detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``anomalies`` table: bars flagged by at least two of the five detectors."""
    return prepare_market_with_anomalies(spark, data_dir).warehouse.anomalies.read()


def clean_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every bar after replacing or dropping invalid bars and adjusting for splits."""
    market = Market(spark, data_dir)
    graded = run_clean_detection_job(market.source, market.warehouse, market.run)
    grade_cols = (
        count_true_flags(RULE_FLAGS).alias("rule_score"),
        "flag_iforest",
        "anomaly_score",
    )
    return graded.select(
        *BAR_KEY, "feed", "close", RETURN, "volume_ratio", *grade_cols, "severity"
    )


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report and return per-symbol row counts for its eight datasets."""
    warehouse = prepare_market_with_anomalies(spark, data_dir).warehouse
    run_report_job(warehouse)
    report_rows = _union_by_name(
        dataset.select(F.lit(name).alias("dataset"), "symbol")
        for name, dataset in read_report(warehouse).items()
    )
    return report_rows.groupBy("dataset", "symbol").agg(F.count("*").alias("row_count"))


def report_without_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the report datasets and outbox when detection has not run yet."""
    market = prepare_market_with_features(spark, data_dir)
    run_report_job(market.warehouse)
    run_alert_job(market.warehouse, market.run)
    outputs = read_report(market.warehouse)
    outputs["marked_bars"] = outputs["price_history"].filter(
        "anomaly_close IS NOT NULL"
    )
    outputs["alerts"] = read_alerts(market.warehouse, market.run)
    return _union_by_name(
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in outputs.items()
    )


def alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run's outbox: one JSON alert for each High or Critical anomaly."""
    market = prepare_market_with_anomalies(spark, data_dir)
    run_alert_job(market.warehouse, market.run)
    return read_alerts(market.warehouse, market.run)


def full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job and return the audit log, including earlier runs."""
    market = Market(spark, data_dir)
    audit = resume_audit_log(market)
    run_daily_job(market.source, market.warehouse, market.run)
    return audit.read().drop("duration_s")


def full_job_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on CSV downloads and return its audit row with output row counts."""
    market = Market(spark, data_dir)
    warehouse = market.warehouse
    audit = resume_audit_log(market)
    run_daily_job(
        market.source, warehouse, market.run, feature_job=run_feature_job_from_csv
    )
    anomalies = warehouse.anomalies.read()
    rule_score = count_true_flags(RULE_FLAGS)
    outputs = {
        "quarantined": filter_by_watchlist(
            warehouse.quarantined_lines.read(), market.table("watchlist")
        ),
        "rule_anomalies": anomalies.filter(rule_score >= ANOMALY_VOTES),
        "rule_alerts": anomalies.filter(rule_score >= ALERT_VOTES),
        "outbox_rows": read_alerts(warehouse, market.run),
        "listed_rows": read_report(warehouse)["anomaly_listing"],
    }
    return get_last_run_with_counts(audit, outputs)


def daily_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the previous and current runs and return each audit row with output row counts."""
    market = Market(spark, data_dir)
    warehouse = market.warehouse
    audit = resume_audit_log(market)
    run_summaries = []
    for run in (market.previous_run, market.run):
        run_daily_job(market.source, warehouse, run)
        outputs = {
            "market_data_rows": warehouse.market_data.read(),
            "anomaly_rows": warehouse.anomalies.read(),
            "outbox_rows": read_alerts(warehouse, run),
        }
        run_summaries.append(get_last_run_with_counts(audit, outputs))
    return _union_by_name(run_summaries)


def sql_reader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the per-symbol overview from a separate SQL session after each of two daily runs."""
    market = Market(spark, data_dir)
    resume_audit_log(market)
    reader_session = spark.newSession()
    output_path = create_scratch_folder(spark, "seen")
    for run in (market.previous_run, market.run):
        run_daily_job(market.source, market.warehouse, run)
        if run == market.previous_run:
            open_for_sql(Warehouse(reader_session, market.warehouse.root))
        else:
            refresh_views(reader_session)
        reader_session.sql(SYMBOL_OVERVIEW_SQL).write.parquet(
            output_path, mode="append"
        )
    return spark.read.parquet(output_path)


def bar_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries since the previous run and return each stored bar with its merge action."""
    market = Market(spark, data_dir)
    initial_batch, incremental_batch = market.earlier_and_later_deliveries()
    store_deliveries(initial_batch, market.warehouse)
    merged = upsert_bars(incremental_batch, market.warehouse)
    return merged.select(*BAR_KEY, "bar_id", *OHLCV, "received_at", ACTION)


def market_data_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``market_data`` rows changed by deliveries since the previous run."""
    market = Market(spark, data_dir)
    warehouse = market.warehouse
    watchlist = market.table("watchlist")
    run = market.run
    initial_batch, incremental_batch = market.earlier_and_later_deliveries()
    refresh_market_data(initial_batch, watchlist, warehouse, run)
    changes = refresh_market_data(
        incremental_batch, watchlist, warehouse, run, TOLERANCE
    )
    return changes.select(*BAR_KEY, ACTION, "close", RETURN, "ma_50", "volume_ratio")


def prepare_market_with_features(spark: SparkSession, data_dir: str) -> Market:
    market = Market(spark, data_dir)
    run_feature_job(market.source, market.warehouse, market.run)
    return market


def prepare_market_with_anomalies(spark: SparkSession, data_dir: str) -> Market:
    market = prepare_market_with_features(spark, data_dir)
    run_detection_job(market.warehouse, market.run)
    return market


def resume_audit_log(market: Market) -> AuditLog:
    audit = AuditLog(market.warehouse)
    audit.adopt(market.table("job_runs"))
    return audit


def get_last_run_with_counts(
    audit: AuditLog, outputs: dict[str, DataFrame]
) -> DataFrame:
    """Return the latest audit row with output row counts for reconciliation."""
    counts = {name: df.agg(F.count("*")).scalar() for name, df in outputs.items()}
    return (
        audit.read()
        .orderBy(F.desc("run_id"))
        .limit(1)
        .drop("duration_s")
        .withColumns(counts)
    )


def summarize_stored_by_symbol(warehouse: Warehouse, run: Run) -> DataFrame:
    """Summarize ``market_data`` and ``anomalies`` by symbol after the run."""
    bars = warehouse.market_data.read().select(*BAR_KEY, "ma_50")
    anomalies = warehouse.anomalies.read().select(
        "symbol", count_true_flags(RULE_FLAGS).alias("votes")
    )
    combined = bars.unionByName(anomalies, allowMissingColumns=True)
    return combined.groupBy(F.lit(run.last_day).alias("run_date"), "symbol").agg(
        F.count("date").alias("market_data_rows"),
        F.max("date").alias("last_date"),
        F.avg("ma_50").alias("avg_ma_50"),
        F.count("votes").alias("anomaly_rows"),
        F.count_if(F.col("votes") >= ANOMALY_VOTES).alias("rule_anomalies"),
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
