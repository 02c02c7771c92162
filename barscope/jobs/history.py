"""Store bar history and determine which periods to read when processing new bars incrementally."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barscope.operators.joins import (
    GroupStats,
    row_count_fits_broadcast,
    apply_bloom_filter,
    filter_matching_rows,
)
from barscope.operators.partitions import repartition_by_symbol, estimate_task_count
from barscope.storage.shelves import (
    BY_DAY,
    BY_MONTH,
    SPAN,
    PartitionScheme,
    build_partition_filter,
)
from barscope.storage.table import Table
from barscope.warehouse import Warehouse

PERIOD_KEY = ["symbol", "period"]

# An array of this many periods is roughly the size of one narrow row.
PERIODS_PER_ROW = 16


class RecomputeScope:
    """The (symbol, period) pairs whose results may change, plus their lookback context.

    Either method can be passed as the scope of a table read to enable partition pruning. If
    ``tasks`` is given, the selected rows are repartitioned by symbol. ``bars`` is the total bar
    count across all periods.
    """

    def __init__(self, periods_df: DataFrame, scheme: PartitionScheme) -> None:
        self._period = scheme.period(scheme.time)
        self._bounded = scheme.bounded
        # The collected sets are bounded in size by the date range and the bucket count.
        partition = scheme.shelf_of("period")
        observation = Observation()
        observed_df = periods_df.observe(
            observation,
            F.collect_set(F.when(F.col("_affected"), partition)).alias("affected"),
            F.collect_set(partition).alias("needed"),
            F.approx_count_distinct("symbol").alias("symbols"),
            F.sum("bars").alias("bars"),
        )
        self._periods = GroupStats(observed_df, PERIOD_KEY)
        self._found = observation.get
        self.bars = self._found["bars"] or 0

    def affected(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        return self._select(df, self._found["affected"], "_affected", tasks)

    def with_context(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        return self._select(df, self._found["needed"], "_affected IS NOT NULL", tasks)

    def _select(
        self, df: DataFrame, partitions: list[str], condition: str, tasks: int | None
    ) -> DataFrame:
        pruned_df = (
            df.filter(build_partition_filter(partitions)) if SPAN in df.columns else df
        )
        with_period_df = pruned_df.withColumn("period", self._period)
        return self._in_periods(with_period_df, condition, tasks).drop("period")

    def _in_periods(
        self, df: DataFrame, condition: str, tasks: int | None
    ) -> DataFrame:
        """Filter ``df`` to the periods matching ``condition``.

        Large sets of periods are collected into one array per symbol to avoid a shuffle by period.
        """
        periods_df = self._periods.figures.filter(condition)
        period_count = self._periods.count
        if row_count_fits_broadcast(period_count):
            return filter_matching_rows(
                df, periods_df, PERIOD_KEY, few=True, tasks=tasks
            )
        can_broadcast = row_count_fits_broadcast(
            max(self._found["symbols"], period_count / PERIODS_PER_ROW)
        )
        if not (can_broadcast or self._bounded):
            filtered_df = (
                self._periods.attach_to(df).filter(condition).drop("bars", "_affected")
            )
            return repartition_by_symbol(filtered_df, tasks)
        if not can_broadcast and SPAN in df.columns:
            # Prefilter, since one late bar forces a scan of a partition of mostly unrelated rows.
            df = apply_bloom_filter(df, periods_df, PERIOD_KEY)
        by_symbol = periods_df.groupBy(F.col("symbol").alias("_symbol"))
        period_arrays_df = by_symbol.agg(F.collect_list("period").alias("_list"))
        join_condition = F.expr("symbol = _symbol AND array_contains(_list, period)")
        return filter_matching_rows(
            df, period_arrays_df, join_condition, can_broadcast, tasks
        )


@dataclass(frozen=True)
class History:
    """A partitioned table of ``bars`` with an ``index`` of bar counts per symbol and period."""

    bars: Table
    index: Table
    shelving: PartitionScheme

    @classmethod
    def daily(cls, warehouse: Warehouse) -> History:
        return cls(warehouse.bar_store, warehouse.bar_months, BY_MONTH)

    @classmethod
    def intraday(cls, warehouse: Warehouse) -> History:
        return cls(warehouse.ticks, warehouse.tick_hours, BY_DAY)

    def add(self, bars_df: DataFrame) -> DataFrame:
        """Upsert the bars, update the index for their periods and return the merged bars.

        Counts are recomputed rather than incremented, so duplicate bars and replayed batches do
        not inflate the index.
        """
        had_bars = self.bars.exists()
        merged_df = self.bars.merge(bars_df)
        by_period = (self.alongside(merged_df) if had_bars else merged_df).groupBy(
            *self._period_key()
        )
        self.index.merge(
            by_period.agg(
                F.count("*").alias("bars"), F.max(self.shelving.time).alias("last")
            )
        )
        return merged_df

    def periods_of(self, bars_df: DataFrame) -> DataFrame:
        return bars_df.select(*self._period_key())

    def alongside(self, bars_df: DataFrame) -> DataFrame:
        """Return all stored bars that share a symbol and period with a row in ``bars_df``."""
        periods_df = bars_df.groupBy(*self._period_key()).agg(
            F.count("*").alias("bars")
        )
        scope = RecomputeScope(
            periods_df.withColumn("_affected", F.lit(True)), self.shelving
        ).affected
        if self.shelving.bounded and len(self.bars.folder.live_versions()) > 1:
            # One shuffle by symbol covers both deduplicating versions and grouping by period.
            return self.bars.read(lambda df: scope(df, estimate_task_count(df)))
        return self.bars.read(scope)

    def reach(self, changed_df: DataFrame, lookback: int) -> RecomputeScope:
        """Return the recompute scope for changed periods, for windows of ``lookback`` prior bars.

        A change affects the next ``lookback`` bars, which in turn need that many preceding bars as
        context. Periods between distant changes are skipped. Windows may then span the gap, but
        only for context rows.
        """
        keys_df = (
            changed_df.select(*PERIOD_KEY)
            .distinct()
            .withColumn("_touched", F.lit(True))
        )
        index_df = self.index.read(lambda df: df.join(keys_df, "symbol", "left_semi"))
        asc_window = "OVER (PARTITION BY symbol ORDER BY period)"
        desc_window = "OVER (PARTITION BY symbol ORDER BY period DESC)"
        periods_df = (
            index_df.join(keys_df, PERIOD_KEY, "left")
            .withColumn("_end", F.expr(f"sum(bars) {asc_window}"))
            .withColumn("_start", F.expr("_end - bars"))
            .withColumn(
                "_since", F.expr(f"_start - max(if(_touched, _end, NULL)) {asc_window}")
            )
            .withColumn("_affected", F.expr(f"coalesce(_since < {lookback}, false)"))
            .withColumn(
                "_until",
                F.expr(f"min(if(_affected, _start, NULL)) {desc_window} - _end"),
            )
            .filter(f"_until < {lookback}")
        )
        return RecomputeScope(
            periods_df.select(*PERIOD_KEY, "bars", "_affected"), self.shelving
        )

    def _period_key(self) -> list[Column | str]:
        return ["symbol", self.shelving.period(self.shelving.time).alias("period")]
