"""Skew-aware joins for adding per-group statistics to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.functions.numeric import quoted
from barscope.operators.partitions import repartition_by_symbol
from barscope.storage.scratch import CountedRows, materialize

# With a key and a few numeric columns per row, this is at most tens of megabytes.
MAX_BROADCAST_ROWS = 250_000


def fits_broadcast(df: DataFrame) -> bool:
    """Check the plan's size estimate against the broadcast threshold, without running a job."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def row_count_fits_broadcast(row_count: float) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def filter_matching_rows(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Column | list[str],
    few: bool,
    tasks: int | None = None,
) -> DataFrame:
    """Keep the rows of ``df`` that match ``lookup_df``. Each must match at most one lookup row.

    If ``tasks`` is set, rows are repartitioned by symbol. If ``few`` is true, a broadcast semi join
    filters them before that shuffle; otherwise a shuffle hash join reuses the partitioning.
    """
    if few:
        matched = repartition_by_symbol(
            df.join(F.broadcast(lookup_df), on, "left_semi"), tasks
        )
    else:
        matched = repartition_by_symbol(df, tasks).join(
            lookup_df.hint("shuffle_hash"), on
        )
    return matched.selectExpr(*map(quoted, df.columns))


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` by the keys in ``lookup_df`` before an exact join, allowing false positives.

    The keys are broadcast as a Bloom filter, whose size is bounded regardless of the key count.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = f"pmod(shiftright({key_hash}, 18), {MAX_BROADCAST_ROWS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom = lookup_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return df.join(F.broadcast(bloom), might_contain, "left_semi")


class GroupStats:
    """Per-group statistics (a few narrow rows each), materialized and counted for large joins."""

    def __init__(self, stats: DataFrame, keys: Sequence[str]) -> None:
        counted = CountedRows(stats)
        self.figures = materialize(counted.rows)
        self.count = counted.count
        self.keys = list(keys)

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Left-join the statistics onto ``df``.

        Up to n = ``MAX_BROADCAST_ROWS`` rows of statistics are broadcast in full. Above that, only
        those for hot keys are broadcast. A hot key has over 1/n of the rows, so there are fewer
        than n of them. The remaining groups use a shuffle join and are too small to skew it.
        """
        stat_cols = [name for name in self.figures.columns if name not in self.keys]
        return self._join(df).selectExpr(*map(quoted, [*df.columns, *stat_cols]))

    def _join(self, df: DataFrame) -> DataFrame:
        keys = self.keys
        if row_count_fits_broadcast(self.count):
            return df.join(F.broadcast(self.figures), keys, "left")
        key_counts = df.groupBy(*keys).count()
        is_hot = (
            F.col("count")
            > key_counts.agg(F.sum("count") / MAX_BROADCAST_ROWS).scalar()
        )
        hot_keys = key_counts.filter(is_hot).select(*keys)
        hot_stats = materialize(hot_keys.join(self.figures, keys, "left"))
        hot_df = df.join(F.broadcast(hot_stats), keys)
        remaining_df = df.join(F.broadcast(hot_stats.select(*keys)), keys, "left_anti")
        return hot_df.unionByName(remaining_df.join(self.figures, keys, "left"))


def join_group_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join one row of statistics per group onto ``df``. With no keys, add them as literals."""
    if keys:
        return GroupStats(stats, keys).attach_to(df)
    values = stats.first() or [None] * len(stats.columns)
    fields = zip(stats.schema, values, strict=True)
    return df.withColumns(
        {f.name: F.lit(value).cast(f.dataType) for f, value in fields}
    )
