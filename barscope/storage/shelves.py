"""Partition schemes for bar tables, so that each micro-batch reads only a few partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from barscope.functions.dates import utc_day, utc_hour

# The layout of existing tables depends on this value, so it cannot change once data is written.
SYMBOL_BUCKETS = 4

SPAN, BUCKET = "shelf_span", "shelf_bucket"


@dataclass(frozen=True)
class PartitionScheme:
    """Partitions a table by a ``span`` of the ``time`` column and a hash bucket of the symbol.

    Bars are counted per ``period``, which is a span or a subdivision of one. ``bounded`` means
    that a symbol's bars fit in a single task.
    """

    time: str
    span: Callable[[str], Column]
    period: Callable[[str], Column]
    bounded: bool = False

    def folders(self, time_col: str | None = None) -> dict[str, Column]:
        return {
            SPAN: self.span(time_col or self.time).cast("string"),
            BUCKET: symbol_bucket(),
        }

    def shelf_of(self, time_col: str) -> Column:
        return F.concat_ws("/", *self.folders(time_col).values())


def symbol_bucket() -> Column:
    return F.expr(f"string(pmod(xxhash64(symbol), {SYMBOL_BUCKETS}))")


def build_partition_filter(partitions: Iterable[str]) -> Column:
    """Build a literal filter that enables partition pruning, which a join would not trigger."""
    return F.expr(f"concat_ws('/', {SPAN}, {BUCKET}) IN ({_to_sql_list(partitions)})")


def build_bucket_filter(buckets: Iterable[str]) -> Column:
    return F.expr(f"{BUCKET} IN ({_to_sql_list(buckets)})")


def _to_sql_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in sorted(values)) or "NULL"


def _truncate_to_month(day: str) -> Column:
    return F.trunc(day, "month")


BY_MONTH = PartitionScheme("date", _truncate_to_month, _truncate_to_month, bounded=True)
BY_DAY = PartitionScheme("bar_time", utc_day, utc_hour)
