"""Send each alert once as bars arrive, and amend or withdraw it when later data changes it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barscope.functions.labels import alert_message
from barscope.jobs.refresh import Refresh
from barscope.operators.alerts import select_alert_bars
from barscope.operators.bars import BAR_KEY
from barscope.operators.changes import ACTION, DELETED, INSERTED, compute_changes
from barscope.operators.ensemble import rule_votes
from barscope.settings import Run
from barscope.storage import files
from barscope.storage.scratch import CountedRows
from barscope.storage.table import Scope, create_empty_df
from barscope.storage.versions import VERSION
from barscope.streaming.daily import Watchlist, monitor
from barscope.warehouse import Warehouse

RAISED = "raised"
AMENDED = "amended"
WITHDRAWN = "withdrawn"

ALERT_SCHEMA = (
    "symbol string, date date, anomaly_score int, severity string, anomaly_direction string, "
    "daily_return_pct double"
)
NOTICE_SCHEMA = f"notice string, {ALERT_SCHEMA}, message string, {VERSION} int"

# Marker file written to a notice folder once it has been merged into ``standing_alerts``.
APPLIED_MARKER = "_APPLIED"


class NoticeOutbox:
    """Outbox of JSON notices in immutable version folders, plus the resulting active alerts.

    Publishing a folder sends its notices. They are merged into ``standing_alerts`` before that
    table is next read, so a replayed batch sends no duplicates. A batch reads no older notices
    and at most two versions of the table.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.folder = warehouse.folder("alert_notices")
        options = {"schema": ALERT_SCHEMA, "max_versions": 2}
        self.standing = warehouse.table("standing_alerts", BAR_KEY, **options)

    def notices(self) -> DataFrame:
        """Return all published notices; ``table_version`` gives the send order."""
        return self._read(self.folder.live_versions())

    def standing_alerts(self, scope: Scope | None = None) -> DataFrame:
        """Return the alerts that are active according to each bar's latest notice."""
        self._apply_newest()
        return self.standing.read(scope)

    def announce(self, alerts: DataFrame, scope: Scope) -> int:
        """Send notices syncing the active alerts in ``scope`` to ``alerts``; return the count."""
        action = F.col(ACTION)
        notice_type = F.when(action == INSERTED, RAISED).when(
            action == DELETED, WITHDRAWN
        )
        notices = CountedRows(
            compute_changes(self.standing_alerts(scope), alerts, BAR_KEY).select(
                notice_type.otherwise(AMENDED).alias("notice"),
                *alerts.columns,
                F.when(action != DELETED, alert_message()).alias("message"),
            )
        )
        version_path = self.folder.next_version()
        notices.rows.write.json(version_path)
        if notices.count:
            self.folder.publish(version_path, self.folder.live_versions())
            self._apply_newest()
        return notices.count

    def _apply_newest(self) -> None:
        latest_path = self.folder.current_version()
        if latest_path and not files.exists(
            self.spark, f"{latest_path}/{APPLIED_MARKER}"
        ):
            action = F.when(F.col("notice") == WITHDRAWN, DELETED)
            changes = self._read([latest_path]).withColumn(ACTION, action)
            self.standing.merge(changes.drop("notice", "message", VERSION))
            files.write_text(self.spark, f"{latest_path}/{APPLIED_MARKER}", "")

    def _read(self, version_paths: list[str]) -> DataFrame:
        if not version_paths:
            return create_empty_df(self.spark, NOTICE_SCHEMA)
        return self.spark.read.option("basePath", self.folder.path).json(
            version_paths, NOTICE_SCHEMA
        )


def announce_alerts(
    deliveries: DataFrame, watchlist: DataFrame, warehouse: Warehouse, run: Run
) -> int:
    """Send a notice for each raised, amended or withdrawn alert and return the number sent.

    Only the four rule-based detectors vote here. A forest is refitted with every new bar, so its
    borderline flags would raise and withdraw alerts spuriously.
    """
    refresh = Refresh(
        deliveries, watchlist, warehouse, run, "alert_notices", run.thresholds
    )
    alerts = select_alert_bars(
        rule_votes(refresh.features(), thresholds=run.thresholds)
    )
    sent_count = NoticeOutbox(warehouse).announce(alerts, refresh.affected_symbols)
    refresh.finish()
    return sent_count


def send_alert_notices(
    deliveries: DataFrame, watchlist: Watchlist, warehouse: Warehouse, run: Run
) -> DataStreamWriter:
    """Return a stream writer that runs ``announce_alerts`` after each micro-batch."""
    return monitor(
        deliveries, watchlist, warehouse, run, "alert_notices", announce_alerts
    )
