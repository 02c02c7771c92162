"""Skew-resistant joins and running totals by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barscope.storage.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_GROUPS = 100_000
MAX_BROADCAST_BYTES = 32 << 20

# Keys with up to this many rows do not cause significant skew.
HOT_KEY_THRESHOLD = 1000


class Groups:
    """A materialized table with one row per group, holding its ``key`` and ``members`` count.

    ``totals`` holds metrics computed over all groups, including any extra ``aggregates``.
    """

    def __init__(self, groups: DataFrame, **aggregates: Column) -> None:
        metrics = {
            "groups": F.count("*"),
            "members": F.sum("members"),
            "room": F.sum(_broadcast_fraction(groups)),
        }
        self.table, self.totals = materialize_with_metrics(
            groups, **metrics, **aggregates
        )

    @property
    def fit_broadcast(self) -> bool:
        return not self.totals["groups"] or self.totals["room"] <= 1

    def attach_to(
        self, df: DataFrame, key: Column | str, shuffle: bool = False
    ) -> DataFrame:
        """Left-join each row's group as the struct ``group``, null for null or unmatched keys.

        Broadcasts all groups if they fit the broadcast budget. Otherwise, or with ``shuffle``, only
        groups whose share of all members exceeds their share of the budget are broadcast, which
        guarantees they fit. Their rows and rows with null keys are then salted, so the shuffle join
        only matches small groups. Every hot key must therefore have a group; see
        ``select_referenced_groups``.
        """
        keyed = df.withColumn("key", F.col(key) if isinstance(key, str) else key)
        group_cols = ["key", F.struct(*self.table.drop("key").columns).alias("group")]
        if not self.totals["groups"] or (self.fit_broadcast and not shuffle):
            groups = F.broadcast(self.table.select(*group_cols))
            return keyed.join(groups, "key", "left").select(*df.columns, "group")

        group_size = F.col("members")
        is_large = (group_size > 1) & (
            group_size / self.totals["members"] > _broadcast_fraction(self.table)
        )
        large_groups = (
            self.table.filter(is_large).select(*group_cols).toDF("key", "large_group")
        )
        small_groups = self.table.filter(~is_large).select(*group_cols)
        needs_salt = F.col("large_group").isNotNull() | F.col("key").isNull()
        joined = keyed.join(F.broadcast(large_groups), "key", "left")
        return (
            _salt_keys(joined, F.when(needs_salt, F.spark_partition_id()).otherwise(-1))
            .join(_salt_keys(small_groups, F.lit(-1)), "key", "left")
            .select(*df.columns, F.coalesce("large_group", "group").alias("group"))
        )


def select_referenced_groups(lookup: DataFrame, df: DataFrame, key: Column) -> Groups:
    """Select the rows of ``lookup``, one per ``key``, that ``df`` references.

    Hot keys missing from ``lookup`` get a null-filled group so that their rows are salted too.
    """
    key_counts = df.groupBy(key.alias("key")).agg(F.count("*").alias("members"))
    joined = key_counts.dropna().join(
        lookup.withColumn("listed", F.lit(True)), "key", "left"
    )
    return Groups(
        joined.filter(F.col("listed") | (F.col("members") > HOT_KEY_THRESHOLD)).drop(
            "listed"
        )
    )


def _broadcast_fraction(groups: DataFrame) -> Column:
    """Estimate a row's share of the broadcast budget, by count or string size, whichever is more."""
    size_fraction = f"octet_length(string(struct({', '.join(groups.columns)}))) / {MAX_BROADCAST_BYTES}"
    return F.expr(f"greatest({size_fraction}, 1 / {MAX_BROADCAST_GROUPS})")


def _salt_keys(df: DataFrame, salt: Column) -> DataFrame:
    """Embed the salt in the join key, since Spark would not shuffle by a constant join column."""
    return df.withColumn("key", F.struct("key", salt.alias("salt")))


def with_running_total(
    df: DataFrame, value: str, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value`` within each group.

    ``order_by`` must have no ties. Range partitioning splits large groups into balanced segments.
    Each segment computes a local running total and adds the totals of the preceding segments. The
    segments are materialized because range boundaries are sampled and could change on recomputation.
    """
    segment_key = F.struct(
        F.col(group_col).alias("of"), F.spark_partition_id().alias("number")
    )
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn("stretch", segment_key)
    )
    offset_window = Window.partitionBy("key.of").orderBy("key.number")
    segments = Groups(
        partitioned.groupBy(F.col("stretch").alias("key"))
        .agg(F.count("*").alias("members"), F.sum(value).alias("own"))
        .withColumn("before", F.sum("own").over(offset_window) - F.col("own"))
    )
    local_window = (
        Window.partitionBy("stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("group.before") + F.sum(value).over(local_window)
    joined = segments.attach_to(partitioned, "stretch")
    return joined.select(*df.columns, total.alias("running_total"))
