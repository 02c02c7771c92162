"""Alerts for High and Critical anomalies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.functions.dates import iso_date
from barscope.functions.labels import alert_message, score_label
from barscope.operators.bars import BAR_KEY
from barscope.operators.ensemble import is_alert
from barscope.operators.indicators import RETURN
from barscope.operators.ordering import with_position
from barscope.settings import as_utc
from barscope.storage.scratch import materialize

ALERT_TYPE = "ANOMALY_DETECTED"


def select_alert_bars(scored_bars: DataFrame) -> DataFrame:
    """Return the bars that trigger an alert, with the columns needed to build it."""
    alert_columns = ("anomaly_score", "severity", "anomaly_direction", RETURN)
    return scored_bars.filter(is_alert()).select(*BAR_KEY, *alert_columns)


def build_alert_queue(scored_bars: DataFrame) -> DataFrame:
    """Return each alert with its message and its ``position`` in the send order."""
    # A sort samples its input first, so materialize the alerts to avoid scoring all bars twice.
    queue = with_position(materialize(select_alert_bars(scored_bars)), _sending_order())
    message = alert_message().alias("message")
    return queue.select(*BAR_KEY, "position", "anomaly_score", "severity", message)


def build_alert_payloads(scored_bars: DataFrame, sent_at: datetime) -> DataFrame:
    """Build the outgoing alert payloads, in send order."""
    sorted_alerts = select_alert_bars(scored_bars).orderBy(*_sending_order())
    return sorted_alerts.select(
        F.lit(ALERT_TYPE).alias("alert_type"),
        F.lit(as_utc(sent_at).replace(tzinfo=None).isoformat()).alias("timestamp"),
        "symbol",
        iso_date("date").alias("date"),
        "severity",
        F.round(RETURN, 2).alias("return_pct"),
        score_label("anomaly_score").alias("score"),
        F.col("anomaly_direction").alias("direction"),
        alert_message().alias("message"),
    )


def _sending_order() -> list[Column | str]:
    return [F.desc("anomaly_score"), *BAR_KEY]
