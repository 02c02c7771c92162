"""Combine and reconcile the main and backup feeds of daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.functions.dates import parse_iso_date
from barscope.operators.bars import (
    BAR_KEY,
    DELIVERY_ORDER,
    filter_usable_deliveries,
    with_finite_prices,
)
from barscope.operators.changes import get_latest_per_key
from barscope.operators.series import DAILY
from barscope.sources.tables import OHLCV

MAIN, BACKUP = "main", "backup"

# Maximum difference at which two closes still match: half of the minimum tick size.
CLOSE_TOLERANCE = 0.005


def union_feeds(deliveries: DataFrame, backup_lines: DataFrame) -> DataFrame:
    """Union both feeds by column name, filling missing columns with null."""

    def tag_source(df: DataFrame, feed: str, id_column: str) -> DataFrame:
        return df.withColumnRenamed(id_column, "source_id").withColumn(
            "feed", F.lit(feed)
        )

    backup = tag_source(_with_parsed_date(backup_lines), BACKUP, "line_id")
    unioned = tag_source(deliveries, MAIN, "bar_id").unionByName(
        backup, allowMissingColumns=True
    )
    common_cols = ["feed", "source_id", *BAR_KEY, *OHLCV]
    return with_finite_prices(unioned).select(
        *common_cols, *sorted(set(unioned.columns) - set(common_cols))
    )


def get_current_backup_bars(backup_lines: DataFrame) -> DataFrame:
    """Return the most recently loaded backup line for each symbol and valid date."""
    return get_latest_per_key(
        filter_usable_deliveries(_with_parsed_date(backup_lines)), BAR_KEY, ["line_id"]
    )


def apply_backup_fallback(deliveries: DataFrame, backup_lines: DataFrame) -> DataFrame:
    """Fall back to the backup bar when the main bar is missing or only the backup has a close.

    All values in a bar come from the same feed.
    """
    only_backup_has_close = (
        F.col("main.close").isNull() & F.col("backup.close").isNotNull()
    )
    use_backup = F.col(MAIN).isNull() | only_backup_has_close
    selected = _join_current_bars(deliveries, backup_lines).select(
        *BAR_KEY,
        F.when(use_backup, BACKUP).otherwise(MAIN).alias("feed"),
        F.when(use_backup, F.col(BACKUP)).otherwise(F.col(MAIN)).alias("bar"),
    )
    return selected.select(*BAR_KEY, "feed", "bar.*")


def reconcile_feeds(deliveries: DataFrame, backup_lines: DataFrame) -> DataFrame:
    """Return mismatches between the feeds, within the backup's date range for each symbol."""
    main, backup = F.col(MAIN), F.col(BACKUP)
    backup_date = F.when(backup.isNotNull(), F.col("date"))
    backup_range = F.min(backup_date).over(DAILY.whole), F.max(backup_date).over(
        DAILY.whole
    )
    closes_differ = F.coalesce(
        F.abs(main["close"] - backup["close"]) > CLOSE_TOLERANCE,
        main["close"].isNull() != backup["close"].isNull(),
    )
    mismatch_type = (
        F.when(backup.isNull(), "main_only")
        .when(main.isNull(), "backup_only")
        .when(closes_differ, "close_differs")
        .when(~main["volume"].eqNullSafe(backup["volume"]), "volume_differs")
    )
    # The backup covers only recent weeks, so filtering first avoids shuffling most of the main feed.
    recent = deliveries.filter(
        F.col("date") >= _with_parsed_date(backup_lines).agg(F.min("date")).scalar()
    )
    compared = _join_current_bars(recent, backup_lines).select(
        *BAR_KEY,
        F.when(F.col("date").between(*backup_range), mismatch_type).alias("finding"),
        main["close"].alias("main_close"),
        backup["close"].alias("backup_close"),
        main["volume"].alias("main_volume"),
        backup["volume"].alias("backup_volume"),
    )
    return compared.filter(F.col("finding").isNotNull())


def _with_parsed_date(backup_lines: DataFrame) -> DataFrame:
    return backup_lines.withColumn("date", parse_iso_date("date"))


def _join_current_bars(deliveries: DataFrame, backup_lines: DataFrame) -> DataFrame:
    """Full outer join the latest bars of both feeds on symbol and date.

    Deduplication leaves both feeds partitioned and sorted by the join key, so the join needs no
    extra shuffle or sort.
    """

    def nest_ohlcv(bars: DataFrame, feed: str) -> DataFrame:
        return bars.select(*BAR_KEY, F.struct(*OHLCV).alias(feed))

    main = nest_ohlcv(
        get_latest_per_key(
            filter_usable_deliveries(deliveries), BAR_KEY, DELIVERY_ORDER
        ),
        MAIN,
    )
    return main.join(
        nest_ohlcv(get_current_backup_bars(backup_lines), BACKUP), BAR_KEY, "full"
    )
