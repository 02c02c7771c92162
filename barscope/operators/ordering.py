"""Assign global row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.storage.scratch import materialize


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add a global row number beginning at ``start``. ``order_by`` must not produce ties.

    Range partitioning balances the rows regardless of skew, and each partition is numbered locally.
    The sorted rows are materialized because range boundaries are sampled and could change on
    recomputation. Only one summary row per partition is collected, to compute the global offsets.
    """
    local_id_cols = {
        "_part": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(local_id_cols))
    partitions = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (partitions[-1]["_part"] + 1 if partitions else 1)
    next_position = start
    for partition_id, first_id, row_count in partitions:
        offsets[partition_id] = next_position - first_id
        next_position += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_part]")
    return sorted_df.withColumn(output_col, F.col("_serial") + offset).drop(
        *local_id_cols
    )
