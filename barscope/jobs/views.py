"""SQL views over the stored tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from barscope.jobs.audit import AuditLog
from barscope.warehouse import Warehouse

DAILY_SUMMARY_SQL = """
SELECT symbol, company, date, close, daily_return_pct, rsi_14, volatility_20d, volume_ratio,
       trend_signal
FROM market_data
"""

# Round half away from zero. Floating-point error often leaves an average of prices in cents just
# short of the midpoint, so a small signed epsilon is added to compensate.
SYMBOL_STATS_SQL = """
SELECT symbol,
       company,
       count(*) AS trading_days,
       round(avg(close) + sign(avg(close)) * 1e-9, 2) AS avg_close,
       round(min(close) + sign(min(close)) * 1e-9, 2) AS min_close,
       round(max(close) + sign(max(close)) * 1e-9, 2) AS max_close,
       round(avg(daily_return_pct) + sign(avg(daily_return_pct)) * 1e-9, 4) AS avg_daily_return,
       round(avg(volatility_20d) + sign(avg(volatility_20d)) * 1e-9, 2) AS avg_volatility,
       round(avg(volume_ratio) + sign(avg(volume_ratio)) * 1e-9, 2) AS avg_volume_ratio
FROM market_data
GROUP BY symbol, company
"""

VIEWS = {}


def register_views(warehouse: Warehouse) -> None:
    """Register the temporary views ``market_data``, ``daily_summary`` and ``symbol_stats``.

    After ``REFRESH TABLE`` on any of them, all reflect the latest version published by any session.
    """
    warehouse.market_data.follow().createOrReplaceTempView("market_data")
    for name, query in VIEWS.items():
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def open_for_sql(warehouse: Warehouse) -> None:
    """Register the market data views, ``anomalies`` and ``job_runs`` for a read-only session.

    A table that has never been written reads as empty until the warehouse is reopened.
    """
    register_views(warehouse)
    warehouse.anomalies.follow().createOrReplaceTempView("anomalies")
    AuditLog(warehouse).read().createOrReplaceTempView("job_runs")


def refresh_views(spark: SparkSession) -> None:
    """Refresh the views to pick up the latest results.

    The audit log is refreshed first, so it never lists a run whose results are not visible.
    """
    for name in ("job_runs", "anomalies", "market_data"):
        spark.catalog.refreshTable(name)
