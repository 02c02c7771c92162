"""Definitions of the tables and other outputs that jobs write under one target folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import SparkSession

from barscope.functions.dates import iso_month
from barscope.learning.forest_tasks import FOREST_TYPE
from barscope.operators.bars import BAR_KEY, DELIVERY_ORDER
from barscope.operators.downloads import DOWNLOAD_ORDER
from barscope.sources.tables import OHLCV_SCHEMA, PRICES, SCHEMAS
from barscope.storage import files
from barscope.storage.parquet import build_dense_encoding_options
from barscope.storage.shelves import BY_DAY, BY_MONTH
from barscope.storage.table import Table
from barscope.storage.versions import VersionedFolder

# tick_id alone identifies an intraday bar. The other key columns let filters run before a shuffle.
TICK_KEY = ("day", "symbol", "bar_time", "tick_id")
TICK_KEY_SCHEMA = "tick_id bigint, symbol string, bar_time timestamp, day date"

ANOMALIES_SCHEMA = (
    "symbol string, company string, date date, close double, daily_return_pct double, "
    "volume_ratio double, anomaly_score int, severity string, anomaly_direction string, "
    "flag_zscore boolean, flag_iqr boolean, flag_iforest boolean, flag_bb boolean, "
    "flag_volume boolean, detected_at timestamp"
)


class Warehouse:
    """Catalog of outputs, each stored at ``<root>/<name>`` unless overridden in ``locations``."""

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.locations = dict(locations or {})

    def location(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}")

    def table(self, name: str, key: Sequence[str], **options) -> Table:
        return Table(self.spark, self.location(name), key, **options)

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.location(name))

    def superseded_versions(self) -> list[str]:
        """List the version folders, across all outputs, that have been replaced or compacted."""
        names = sorted({*files.list_names(self.spark, self.root), *self.locations})
        return [
            version
            for name in names
            for version in self.folder(name).superseded_versions()
        ]

    @cached_property
    def bar_store(self) -> Table:
        """The current version of every daily bar received from the main feed."""
        options = {"schema": SCHEMAS["daily_bars"], "precedence": DELIVERY_ORDER}
        return self.table("bar_store", BAR_KEY, folders=BY_MONTH.folders(), **options)

    @cached_property
    def bar_months(self) -> Table:
        """Stored bar count and latest date per symbol and month."""
        schema = "symbol string, period date, bars bigint, last date"
        return self.table("bar_months", ("symbol", "period"), schema=schema)

    @cached_property
    def downloaded_bars(self) -> Table:
        """Daily bars from CSV downloads, each with its source file and line number."""
        return self.table("downloaded_bars", BAR_KEY, precedence=DOWNLOAD_ORDER)

    @cached_property
    def quarantined_lines(self) -> Table:
        """Downloaded files and lines that failed to parse, with the raw text and the reason."""
        return self.table(
            "quarantined_lines", ("file_id", "line_no"), precedence=("fetched_at",)
        )

    @cached_property
    def accepted_bars(self) -> Table:
        return self.table("accepted_bars", ("bar_id",))

    @cached_property
    def quarantined_bars(self) -> Table:
        return self.table("quarantined_bars", ("bar_id",))

    @cached_property
    def rejected_bars(self) -> Table:
        """Current bars from either feed that were rejected during cleaning, with the reason."""
        return self.table("rejected_bars", (*BAR_KEY, "feed"))

    @cached_property
    def market_data(self) -> Table:
        """Bars and indicators for the monitored symbols."""
        encoding = build_dense_encoding_options(PRICES)
        return self.table(
            "market_data", BAR_KEY, folders=BY_MONTH.folders(), encoding=encoding
        )

    @cached_property
    def anomalies(self) -> Table:
        """Bars with at least two detector votes. Reads as empty before the first detection run."""
        return self.table("anomalies", BAR_KEY, schema=ANOMALIES_SCHEMA)

    @cached_property
    def intraday_anomalies(self) -> Table:
        return self.table("intraday_anomalies", ("symbol", "bar_time", "tick_id"))

    @cached_property
    def forests(self) -> Table:
        """Each symbol's isolation forest, fitted on its historical daily bars."""
        return self.table("forests", ("symbol",))

    @cached_property
    def shock_model(self) -> Table:
        return self.table("shock_model", ("signal", "above"))

    @cached_property
    def quote_board(self) -> Table:
        return self.table("quote_board", ("symbol",))

    @cached_property
    def arrivals(self) -> Table:
        """Arrival log of daily bar deliveries, used to detect duplicates."""
        schema = "arrival_day date, bar_id bigint, delay_days int"
        partition_columns = {"arrival_month": iso_month("arrival_day")}
        return self.table(
            "arrivals",
            ("arrival_day", "bar_id"),
            schema=schema,
            folders=partition_columns,
        )

    @cached_property
    def feed_lateness(self) -> Table:
        return self.table("feed_lateness", ("arrival_day",))

    @cached_property
    def ticks(self) -> Table:
        """All streamed intraday bars, deduplicated."""
        schema = f"{TICK_KEY_SCHEMA}, {OHLCV_SCHEMA}"
        return self.table("ticks", TICK_KEY, schema=schema, folders=BY_DAY.folders())

    @cached_property
    def tick_hours(self) -> Table:
        """Intraday bar count and latest timestamp per symbol and hour."""
        schema = "symbol string, period timestamp, bars bigint, last timestamp"
        return self.table("tick_hours", ("symbol", "period"), schema=schema)

    @cached_property
    def hourly_bars(self) -> Table:
        return self.table("hourly_bars", ("symbol", "hour_start"))

    @cached_property
    def volume_spikes(self) -> Table:
        schema = f"{TICK_KEY_SCHEMA}, volume bigint, volume_ratio double"
        return self.table(
            "volume_spikes", TICK_KEY, schema=schema, folders=BY_DAY.folders()
        )

    @cached_property
    def intraday_forests(self) -> Table:
        """Each symbol's latest forest, if any, and its bar count when the fit was attempted."""
        schema = (
            f"symbol string, train_rows bigint, cutoff double, forest {FOREST_TYPE}, "
            "history_bars bigint"
        )
        return self.table("intraday_forests", ("symbol",), schema=schema)

    @cached_property
    def forest_verdicts(self) -> Table:
        """The isolation forest prediction for each streamed bar."""
        schema = (
            f"{TICK_KEY_SCHEMA}, daily_return_pct double, forest_score double, train_rows bigint, "
            "cutoff double, flag_iforest boolean, in_sample boolean"
        )
        return self.table(
            "forest_verdicts", TICK_KEY, schema=schema, folders=BY_DAY.folders()
        )

    def outbox(self, run_at: datetime) -> VersionedFolder:
        """Return the alert outbox folder for the run at ``run_at``."""
        return VersionedFolder(
            self.spark, f"{self.location('outbox')}/{run_at:%Y%m%dT%H%M%SZ}"
        )
