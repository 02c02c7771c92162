"""Series definitions and trailing windows that scale to series of any length."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barscope.functions.numeric import quoted
from barscope.operators.ordering import with_position


@dataclass(frozen=True)
class Series:
    """A series partitioned by ``keys`` and sorted by ``order``, which is unique within each key.

    A ``bounded`` series is known to fit in one task, so all indicators and detectors share one
    shuffle. An unbounded series may hold a large fraction of the table, so operators process it in
    blocks of about ``block_rows`` rows.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    bounded: bool = False
    block_rows: int = 8192

    @property
    def window(self) -> WindowSpec:
        self._require_bound()
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def window_sql(self) -> str:
        self._require_bound()
        keys, order = (
            ", ".join(map(quoted, names)) for names in (self.keys, self.order)
        )
        return f"PARTITION BY {keys} ORDER BY {order}"

    @property
    def so_far(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self) -> WindowSpec:
        """Window over the entire series, ordered so that floating-point sums are deterministic."""
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def _require_bound(self) -> None:
        if not self.bounded:
            raise ValueError(
                "a window over an unbounded series would run in a single task"
            )


# After deduplicating to the current version of each bar, a symbol has at most one row per day, so
# the calendar bounds the series regardless of the number of deliveries.
DAILY = Series(("symbol",), ("date",), bounded=True)
WEEKLY = Series(("symbol",), ("week_start",), bounded=True)

# Unbounded: intraday bars are activity-based, a session has a bar per symbol, MARKET has all bars.
INTRADAY = Series(("symbol",), ("bar_time", "tick_id"))
SESSION = Series(("date",), ("symbol",))
MARKET = Series((), ("symbol", "date"))


def apply_over_series(
    df: DataFrame,
    series: Series,
    lookback: int,
    transform: Callable[[DataFrame, Series], DataFrame],
) -> DataFrame:
    """Apply ``transform``, which needs a bounded series and up to ``lookback`` preceding rows.

    Unbounded series are split into blocks by position, since no time interval bounds their size.
    Each block overlaps the last rows of the previous block, so the result is identical to that
    of a single window over the whole series.
    """
    if series.bounded:
        return transform(df, series)
    block_size = max(series.block_rows, lookback)
    numbered = with_position(df, [*series.keys, *series.order], "_position", start=0)
    primary_block = f"_position div {block_size}"
    block_ids = F.expr(
        f"sequence({primary_block}, (_position + {lookback}) div {block_size})"
    )
    block_series = Series(("_block", *series.keys), ("_position",), bounded=True)
    transformed = transform(
        numbered.withColumn("_block", F.explode(block_ids)), block_series
    )
    return transformed.filter(f"_block = {primary_block}").drop("_block", "_position")
