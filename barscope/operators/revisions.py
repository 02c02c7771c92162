"""Revision history of daily bars (SCD Type 2): every version with its validity interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.operators.bars import BAR_KEY, DELIVERY_ORDER, filter_usable_deliveries
from barscope.operators.joins import GroupStats
from barscope.operators.ordering import with_position
from barscope.operators.series import Series, apply_over_series
from barscope.operators.statistics import with_aggregates
from barscope.sources.tables import OHLCV

MAX_DELIVERIES_PER_TASK = 20_000

BOUNDED_DELIVERY_SERIES = Series(tuple(BAR_KEY), tuple(DELIVERY_ORDER), bounded=True)
UNBOUNDED_DELIVERY_SERIES = Series(tuple(BAR_KEY), tuple(DELIVERY_ORDER))


def build_revision_history(
    deliveries: DataFrame, max_per_task: int = MAX_DELIVERIES_PER_TASK
) -> DataFrame:
    """Return one row per bar version. A change to any OHLCV value starts a new version.

    Most bars have few deliveries and use a single window. A polled bar can have arbitrarily many,
    so deliveries are counted per bar first, and skewed keys are processed in blocks.
    """
    rows = filter_usable_deliveries(deliveries).select(
        *BAR_KEY, *DELIVERY_ORDER, *OHLCV
    )
    counts = rows.groupBy(*BAR_KEY).count()
    skewed_keys = GroupStats(counts.filter(F.col("count") > max_per_task), BAR_KEY)
    if skewed_keys.count:
        joined = skewed_keys.attach_to(rows)
        bounded_versions = _build_bounded_versions(
            joined.filter("count IS NULL").drop("count")
        )
        versions = bounded_versions.unionByName(
            _build_unbounded_versions(joined.filter("count > 0").drop("count"))
        )
    else:
        versions = _build_bounded_versions(rows)
    valid_from = F.col("received_at").alias("valid_from")
    return versions.select(
        *BAR_KEY, "version", "bar_id", *OHLCV, valid_from, "valid_to"
    )


def _drop_unchanged_deliveries(rows: DataFrame, series: Series) -> DataFrame:
    """Drop deliveries whose OHLCV values match the previous row, which also removes duplicates."""
    ohlcv = F.struct(*OHLCV)
    flagged = rows.withColumn(
        "_repeats", ohlcv.eqNullSafe(F.lag(ohlcv).over(series.window))
    )
    return flagged.filter(~F.col("_repeats")).drop("_repeats")


def _build_bounded_versions(rows: DataFrame) -> DataFrame:
    window = BOUNDED_DELIVERY_SERIES.window
    version_cols = {
        "version": F.row_number().over(window),
        "valid_to": F.lead("received_at").over(window),
    }
    return _drop_unchanged_deliveries(rows, BOUNDED_DELIVERY_SERIES).withColumns(
        version_cols
    )


def _build_unbounded_versions(rows: DataFrame) -> DataFrame:
    changes = apply_over_series(
        rows.distinct(), UNBOUNDED_DELIVERY_SERIES, 1, _drop_unchanged_deliveries
    )
    numbered = with_position(changes, [*BAR_KEY, *DELIVERY_ORDER])
    position = F.col("position")
    next_versions = numbered.select(
        *BAR_KEY,
        (position - 1).alias("position"),
        F.col("received_at").alias("valid_to"),
    )
    return (
        with_aggregates(
            numbered, {"_first": "min(position)"}, UNBOUNDED_DELIVERY_SERIES
        )
        .join(next_versions, [*BAR_KEY, "position"], "left")
        .withColumn("version", (position - F.col("_first") + 1).cast("int"))
        .drop("position", "_first")
    )
