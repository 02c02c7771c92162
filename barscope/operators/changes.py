"""Deduplication by key and change detection between two snapshots of a table."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barscope.functions.numeric import differs, quoted

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


def prefix_key_with_hash(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to the key columns, which makes sorting about a third faster.

    Spark can compare rows by sort prefix alone when their first sort values differ. The trade-off
    is that other operators cannot reuse the resulting sort order.
    """
    return [F.xxhash64(*keys), *keys]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values.

    Spark plans this as a window group limit that also runs before the shuffle, so each input
    partition emits at most one row per key, regardless of how many versions the key has.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Return the inserts, updates and deletes from ``old_df`` to ``new_df``, tagged by ``action``.

    Deleted rows have null non-key columns. If ``tolerance`` is set, doubles within that relative
    tolerance are treated as unchanged.
    """
    value_types = {name: dtype for name, dtype in new_df.dtypes if name not in keys}
    before, after = F.col("_before"), F.col("_after")

    def has_changed(name: str) -> Column:
        if value_types[name] == "double":
            return differs(
                f"_before.{quoted(name)}", f"_after.{quoted(name)}", tolerance
            )
        return ~before[name].eqNullSafe(after[name])

    is_updated = (
        reduce(operator.or_, map(has_changed, value_types))
        if tolerance
        else before != after
    )
    action = (
        F.when(before.isNull(), INSERTED)
        .when(after.isNull(), DELETED)
        .when(is_updated, UPDATED)
    )
    values = F.expr(f"struct({', '.join(map(quoted, value_types))})")
    joined = new_df.select(*keys, values.alias("_after")).join(
        old_df.select(*keys, values.alias("_before")), list(keys), "full"
    )
    changes = joined.select(*keys, "_after.*", action.alias(ACTION)).filter(
        F.col(ACTION).isNotNull()
    )
    return changes.selectExpr(*map(quoted, new_df.columns), ACTION)
