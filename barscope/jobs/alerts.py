"""Write a run's alerts to its outbox for an email or chat relay to consume."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barscope.operators.alerts import build_alert_payloads
from barscope.settings import Run
from barscope.storage.scratch import CountedRows
from barscope.storage.table import create_empty_df
from barscope.warehouse import Warehouse

# Schema of the alert JSON. The ``return_%`` key is mapped to a SQL-safe column name on read.
ALERT_SCHEMA = (
    "alert_type string, timestamp string, symbol string, date string, severity string, "
    "`return_%` double, score string, direction string, message string"
)
RETURN_KEY = "return_%"
RETURN_COLUMN = "return_pct"


class StagedAlerts:
    """Stages one JSON line per stored High or Critical anomaly until ``send`` publishes them.

    Reading the files in name order yields the highest scores first. Alerts are not deduplicated
    across runs: each run resends all of them.
    """

    def __init__(self, warehouse: Warehouse, run: Run) -> None:
        self._outbox = warehouse.outbox(run.at)
        self._version = None
        self._count = 0
        if warehouse.anomalies.exists():
            payloads_df = build_alert_payloads(warehouse.anomalies.read(), run.at)
            alerts = CountedRows(
                payloads_df.withColumnRenamed(RETURN_COLUMN, RETURN_KEY)
            )
            self._version = self._outbox.next_version()
            alerts.rows.write.json(self._version)
            self._count = alerts.count

    def send(self) -> int:
        if self._version:
            self._outbox.publish(self._version)
        return self._count


def run_alert_job(warehouse: Warehouse, run: Run) -> int:
    """Publish the run's alerts and return the alert count."""
    return StagedAlerts(warehouse, run).send()


def read_alerts(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return the run's published alerts, or an empty DataFrame if it published none."""
    spark = warehouse.spark
    version = warehouse.outbox(run.at).current_version()
    df = (
        spark.read.json(version, ALERT_SCHEMA)
        if version
        else create_empty_df(spark, ALERT_SCHEMA)
    )
    return df.withColumnRenamed(RETURN_KEY, RETURN_COLUMN)
