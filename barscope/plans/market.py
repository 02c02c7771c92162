"""Access to a directory's raw tables and the base DataFrames shared by most named queries."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.operators.bars import get_run_bars, get_current_series, deduplicate_ticks
from barscope.operators.ensemble import rule_votes
from barscope.operators.indicators import engineer_features, returns, with_indicators
from barscope.settings import HISTORY_START, Run, as_utc
from barscope.sources.folder import SourceFolder
from barscope.storage.scratch import create_scratch_folder
from barscope.warehouse import Warehouse

# Fixed dates keep named queries reproducible regardless of when they run. Each can be overridden
# in the Spark session config.
DEFAULT_DATES = {
    "spark.barscope.runAt": "2025-03-10T06:00:00",
    "spark.barscope.previousRunAt": "2025-02-01T06:00:00",
    "spark.barscope.historyStart": HISTORY_START.isoformat(),
    "spark.barscope.lastSession": "2025-02-28",
    "spark.barscope.trainBefore": "2024-07-01",
}


class Market:
    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.source = SourceFolder(spark, str(data_dir))

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, create_scratch_folder(self.spark, "warehouse"))

    @property
    def run(self) -> Run:
        return self.run_at("runAt")

    @property
    def previous_run(self) -> Run:
        return replace(
            self.run_at("previousRunAt"), received_before=self.previous_run_at
        )

    @property
    def previous_run_at(self) -> datetime:
        return as_utc(self._setting("previousRunAt"))

    @property
    def run_on_earlier_deliveries(self) -> Run:
        """The current run, restricted to deliveries received before the previous run."""
        return replace(self.run, received_before=self.previous_run_at)

    @property
    def last_session(self) -> date:
        """The latest trading day expected in the feed."""
        return date.fromisoformat(self._setting("lastSession"))

    @property
    def train_before(self) -> date:
        """The training cutoff date. Models train on earlier bars and score the rest."""
        return date.fromisoformat(self._setting("trainBefore"))

    def run_at(self, setting: str) -> Run:
        start = date.fromisoformat(self._setting("historyStart"))
        return Run(at=as_utc(self._setting(setting)), start=start)

    def table(self, name: str) -> DataFrame:
        return self.source.table(name)

    def earlier_and_later_deliveries(self) -> tuple[DataFrame, DataFrame]:
        """Split daily deliveries into those received before and since the previous run."""
        deliveries = self.table("daily_bars")
        is_earlier = F.col("received_at") < self.previous_run_at
        return deliveries.filter(is_earlier), deliveries.filter(~is_earlier)

    def bars(self) -> DataFrame:
        """Return the current daily bars for all symbols and dates."""
        return get_current_series(self.table("daily_bars"))

    def returns(self) -> DataFrame:
        return returns(self.bars())

    def indicators(self) -> DataFrame:
        """Return all current bars with indicators, including bars without a return."""
        return with_indicators(self.bars())

    def monitored_bars(self, run: Run | None = None) -> DataFrame:
        return get_run_bars(
            self.table("daily_bars"), self.table("watchlist"), run or self.run
        )

    def market_data(self, run: Run | None = None) -> DataFrame:
        """Return the feature job's output unmaterialized, so Spark can prune the query plan."""
        return engineer_features(self.monitored_bars(run))

    def votes(self, run: Run | None = None) -> DataFrame:
        """Return ``market_data`` graded by the four rule-based detectors."""
        return rule_votes(self.market_data(run))

    def rule_anomalies(self) -> DataFrame:
        return self.votes().filter("is_anomaly")

    def ticks(self, *value_cols: str) -> DataFrame:
        """Return deduplicated intraday bars with the given value columns."""
        return deduplicate_ticks(self.table("intraday_bars"), value_cols)

    def _setting(self, name: str) -> str:
        key = f"spark.barscope.{name}"
        return self.spark.conf.get(key, DEFAULT_DATES[key])
