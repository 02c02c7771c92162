"""Queries for feed ingestion, data quality and job run health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barscope.jobs.ingest import run_validation_job
from barscope.operators import downloads, estimates, feeds, quality, suspects
from barscope.operators.bars import BAR_KEY, filter_by_watchlist
from barscope.operators.quotes import get_latest_quotes
from barscope.operators.revisions import build_revision_history
from barscope.operators.run_health import summarize_monthly_run_health
from barscope.plans.market import Market
from barscope.sources.downloads import parse_downloads


def scan_ohlcv_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the CSV downloads into a typed bar, or mark it as malformed."""
    lines = parse_downloads(Market(spark, data_dir).source.downloads())
    return lines.drop("fetched_at", "reason", "text")


def download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize downloads per monitored symbol, including whether the latest one succeeded."""
    market = Market(spark, data_dir)
    return downloads.summarize_download_health(
        market.source.downloads(), market.table("watchlist")
    )


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate daily deliveries and return the results from the accepted and quarantine tables."""
    market = Market(spark, data_dir)
    warehouse = market.warehouse
    run_validation_job(market.source, warehouse)
    results = warehouse.accepted_bars.read().unionByName(
        warehouse.quarantined_bars.read()
    )
    return results.select("bar_id", *BAR_KEY, "verdict", "copies")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the primary and backup feeds using a common schema."""
    market = Market(spark, data_dir)
    return feeds.union_feeds(market.table("daily_bars"), market.table("backup_bars"))


def feed_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars for monitored symbols, filling primary feed gaps from the backup feed."""
    market = Market(spark, data_dir)
    bars = feeds.apply_backup_fallback(
        market.table("daily_bars"), market.table("backup_bars")
    )
    return filter_by_watchlist(bars, market.table("watchlist")).drop("company")


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that are missing from one feed or have a mismatched close or volume."""
    market = Market(spark, data_dir)
    return feeds.reconcile_feeds(
        market.table("daily_bars"), market.table("backup_bars")
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each daily bar with its validity interval."""
    return build_revision_history(Market(spark, data_dir).table("daily_bars"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row, delivery, bar and symbol counts for the primary feed."""
    return quality.ingest_summary(Market(spark, data_dir).table("daily_bars"))


def approx_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the primary feed's distinct symbol and bar counts, by arrival month and overall."""
    return estimates.estimate_ingest_summary(
        Market(spark, data_dir).table("daily_bars")
    )


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last known close and volume, with its company name."""
    market = Market(spark, data_dir)
    return get_latest_quotes(market.bars(), market.table("watchlist"))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or stale watchlist symbols, and feed symbols not on the watchlist."""
    market = Market(spark, data_dir)
    tables = map(market.table, ("daily_bars", "watchlist", "trading_calendar"))
    return quality.check_watchlist_coverage(*tables, market.last_session)


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading-day gaps in each series, which row-based windows silently skip."""
    market = Market(spark, data_dir)
    return quality.find_missing_sessions(
        market.bars(), market.table("trading_calendar")
    )


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that jump by a multiple and revert the next day, suggesting a decimal error."""
    return suspects.find_bad_prints(Market(spark, data_dir).bars())


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of a week or more in which a symbol's close is unchanged."""
    return suspects.find_frozen_prices(Market(spark, data_dir).bars())


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audit log by month: failures, days without success, volumes and durations."""
    return summarize_monthly_run_health(Market(spark, data_dir).table("job_runs"))
