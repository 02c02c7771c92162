"""Incrementally refresh the stored tables from new deliveries.

A refresh produces the same result as a batch run over all deliveries so far. What it recomputes
depends on its deliveries, and on how its watchlist and dates differ from those of the last
completed refresh. An interrupted refresh can therefore be recovered by rerunning it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.jobs.batch_runs import count_batch_runs, require_history
from barscope.jobs.detection import find_anomalies
from barscope.jobs.history import PERIOD_KEY, History
from barscope.operators.bars import (
    BAR_KEY,
    filter_between_dates,
    filter_by_watchlist,
    filter_usable_deliveries,
)
from barscope.operators.changes import ACTION, INSERTED, KEPT, UPDATED, compute_changes
from barscope.operators.indicators import LOOKBACK, engineer_features
from barscope.operators.joins import row_count_fits_broadcast, filter_matching_rows
from barscope.operators.partitions import (
    BARS_PER_TASK,
    repartition_by_symbol,
    count_tasks,
    estimate_task_load,
    estimate_task_count,
)
from barscope.settings import Run
from barscope.sources.tables import OHLCV
from barscope.storage.scratch import materialize_with_metrics
from barscope.storage.shelves import (
    BUCKET,
    SYMBOL_BUCKETS,
    build_bucket_filter,
    symbol_bucket,
)
from barscope.storage.table import Scope, create_empty_df
from barscope.warehouse import Warehouse

REFRESH_STATE_SCHEMA = "symbol string, company string, last_day date, terms string"

# At or above this many recomputed bars, indicators are written without diffing them first.
BULK_BARS = 100_000

# A scope that also repartitions the selected rows by symbol into a given number of tasks.
Selection = Callable[[DataFrame, int], DataFrame]


def store_deliveries(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge deliveries into ``bar_store``, where an older version never replaces a newer one.

    Returns the latest of these deliveries for each symbol and date.
    """
    return History.daily(warehouse).add(filter_usable_deliveries(deliveries))


def upsert_bars(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the deliveries and return all stored bars with the ``action`` applied to each."""
    previous_ids = warehouse.bar_store.read().select(
        *BAR_KEY, F.col("bar_id").alias("_before")
    )
    store_deliveries(deliveries, warehouse)
    action = (
        F.when(F.col("_before").isNull(), INSERTED)
        .when(F.col("_before") != F.col("bar_id"), UPDATED)
        .otherwise(KEPT)
    )
    joined_df = warehouse.bar_store.read().join(previous_ids, BAR_KEY, "left")
    return joined_df.withColumn(ACTION, action).drop("_before")


def refresh_market_data(
    deliveries: DataFrame,
    watchlist: DataFrame,
    warehouse: Warehouse,
    run: Run,
    tolerance: float = 0.0,
) -> DataFrame:
    """Apply the deliveries, which may be empty, and return the changes to ``market_data``."""
    require_history(warehouse)
    refresh = Refresh(deliveries, watchlist, warehouse, run, "market_data")
    changes = refresh.update_market_data(tolerance)
    refresh.finish()
    return changes


def refresh_anomalies(
    deliveries: DataFrame, watchlist: DataFrame, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Refresh ``market_data`` and the five-detector ``anomalies``; return the anomaly changes."""
    require_history(warehouse)
    settings = (run.thresholds, run.forest)
    refresh = Refresh(deliveries, watchlist, warehouse, run, "market_data", settings)
    refresh.update_market_data()
    changes = refresh.update_anomalies()
    refresh.finish()
    return changes


class Refresh:
    """Stores deliveries and determines which parts of an ``output`` must be recomputed.

    An output's basis is its saved refresh state: the watchlist and last day of its last completed
    refresh. All bars of a symbol that has since been added, removed or renamed are treated as new,
    as are the bars between the previous and current last day. Everything is recomputed if there is
    no basis, or if a batch run or a change to the start date or ``settings`` has invalidated it.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        watchlist: DataFrame,
        warehouse: Warehouse,
        run: Run,
        output: str,
        settings: object = None,
    ) -> None:
        self.warehouse, self.run = warehouse, run
        self._watchlist = watchlist.select("symbol", "company").dropna(
            subset=["symbol"]
        )
        self._history = History.daily(warehouse)
        self._basis = warehouse.table(
            f"{output}_basis", ["symbol"], schema=REFRESH_STATE_SCHEMA
        )
        self._terms = repr((count_batch_runs(warehouse), run.start, settings))

        new_periods = self._history.periods_of(store_deliveries(deliveries, warehouse))
        previous_state = self._basis.read().first()
        self._touched, self._has_basis = None, False
        if previous_state and previous_state.terms == self._terms:
            invalidated = self._shifted_periods(previous_state.last_day)
            self._has_basis = invalidated is None
            self._touched = (
                new_periods if invalidated is None else new_periods.union(invalidated)
            )
        if previous_state and not self._has_basis:
            # Clear the basis: until this refresh finishes, neither the old nor the new one applies.
            self._basis.replace(create_empty_df(warehouse.spark, REFRESH_STATE_SCHEMA))

    def affected_symbols(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        if self._touched is None:
            return repartition_by_symbol(df, tasks)
        symbols, metrics = self._symbols
        pruned_df = (
            df.filter(build_bucket_filter(metrics["buckets"]))
            if BUCKET in df.columns
            else df
        )
        return filter_matching_rows(
            pruned_df,
            symbols,
            ["symbol"],
            row_count_fits_broadcast(metrics["symbols"]),
            tasks,
        )

    def features(self) -> DataFrame:
        """Compute indicators over the full history of the affected symbols."""
        return self._features(self.affected_symbols)

    def update_market_data(self, tolerance: float = 0.0) -> DataFrame:
        """Insert, update and delete rows of ``market_data``, and return those changes.

        A bar never affects earlier rows, and affects later ones only within the lookback window,
        so only the months in that range are read and recomputed. Indicators are several times
        larger than their bars, so bulk updates are written directly by the tasks that compute them.
        """
        table = self.warehouse.market_data
        if self._touched is None:
            task_load = estimate_task_load(self.warehouse.bar_store.read())
            return table.overwrite(
                self._parts(self.affected_symbols, task_load), None, tolerance
            )
        refresh_range = self._history.reach(self._touched, LOOKBACK)
        feature_dfs = self._parts(
            refresh_range.with_context, refresh_range.bars / BARS_PER_TASK
        )
        recomputed_dfs = [refresh_range.affected(df) for df in feature_dfs]
        if len(recomputed_dfs) == 1 and refresh_range.bars < BULK_BARS:
            return table.sync(recomputed_dfs[0], refresh_range.affected, tolerance)
        return table.overwrite(recomputed_dfs, refresh_range.affected, tolerance)

    def update_anomalies(self) -> DataFrame:
        """Sync ``anomalies`` with the stored ``market_data`` and return the changes.

        Detectors use whole-series statistics, so each affected symbol is rescored in full.
        """
        scope = self._as_series(self.affected_symbols, wide=True)
        recomputed_df = find_anomalies(self.warehouse.market_data.read(scope), self.run)
        return self.warehouse.anomalies.sync(recomputed_df, self.affected_symbols)

    def finish(self) -> None:
        """Save the basis. Call this once the output is up to date."""
        if not self._has_basis:
            state_columns = {
                "last_day": F.lit(self.run.last_day),
                "terms": F.lit(self._terms),
            }
            self._basis.replace(self._watchlist.withColumns(state_columns))

    def _shifted_periods(self, previous_last_day: date) -> DataFrame | None:
        """Return periods invalidated by a new watchlist or last day, or None if neither changed."""
        previous_watchlist = self._basis.read().select("symbol", "company")
        watchlist_changes, metrics = materialize_with_metrics(
            compute_changes(previous_watchlist, self._watchlist, ["symbol"]),
            symbols=F.count("*"),
        )
        start, end = sorted([previous_last_day, self.run.last_day])
        if not metrics["symbols"] and start == end:
            return None
        overlaps_range = (
            F.lit(start < end) & (F.col("last") > start) & (F.col("period") <= end)
        )
        months = self._history.index.read().join(watchlist_changes, "symbol", "left")
        return months.filter(F.col(ACTION).isNotNull() | overlaps_range).select(
            *PERIOD_KEY
        )

    @cached_property
    def _symbols(self) -> tuple[DataFrame, dict]:
        symbols = self._touched.select("symbol").distinct()
        buckets = F.collect_set(symbol_bucket())
        return materialize_with_metrics(symbols, buckets=buckets, symbols=F.count("*"))

    def _as_series(
        self, scope: Selection, tasks: int | None = None, wide: bool = False
    ) -> Scope:
        """Build a scope that filters to the run's dates and repartitions the selection by symbol.

        A table holds few versions per key, so deduplication can reuse the window shuffle.
        """

        def apply_scope(df: DataFrame) -> DataFrame:
            in_range_df = filter_between_dates(df, self.run.start, self.run.last_day)
            return scope(in_range_df, tasks or estimate_task_count(df, wide))

        return apply_scope

    def _parts(self, scope: Selection, task_load: float) -> list[DataFrame]:
        """Compute indicators; split large inputs by bucket so tasks write to fewer partitions."""
        spark = self.warehouse.spark
        if task_load <= spark.sparkContext.defaultParallelism:
            return [self._features(scope, count_tasks(spark, task_load))]

        def compute_bucket_features(bucket: int) -> DataFrame:
            return self._features(
                lambda df, tasks: scope(
                    df.filter(build_bucket_filter([str(bucket)])), tasks
                ),
                count_tasks(spark, task_load / SYMBOL_BUCKETS),
            )

        return [compute_bucket_features(bucket) for bucket in range(SYMBOL_BUCKETS)]

    def _features(self, scope: Selection, tasks: int | None = None) -> DataFrame:
        stored_bars = self.warehouse.bar_store.read(self._as_series(scope, tasks))
        bars = filter_by_watchlist(stored_bars, self._watchlist)
        return engineer_features(bars.select(*BAR_KEY, "company", *OHLCV))
