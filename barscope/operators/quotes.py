"""Latest quotes for each symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.functions.dates import utc_day
from barscope.operators.bars import (
    DELIVERY_ORDER,
    filter_usable_deliveries,
    with_company,
)


def get_latest_quotes(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each symbol's latest non-null close and volume, which may be from different days."""

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("date"))).alias(
            name
        )

    quotes = bars.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        last_non_null("close"),
        last_non_null("volume"),
    )
    enriched = with_company(quotes, watchlist)
    return enriched.select("symbol", "company", "last_date", "close", "volume")


def quote_board(deliveries: DataFrame) -> DataFrame:
    """Return each symbol's latest delivery that has a close and is not dated after its arrival.

    This is a plain aggregation with one row of state per symbol, so it also supports streaming.
    """
    is_valid = F.col("close").isNotNull() & (F.col("date") <= utc_day("received_at"))
    latest_quote = F.max(F.struct("date", *DELIVERY_ORDER, "close", "volume")).alias(
        "quote"
    )
    quotes = (
        filter_usable_deliveries(deliveries)
        .filter(is_valid)
        .groupBy("symbol")
        .agg(latest_quote)
    )
    fields = ("date", "close", "volume", "bar_id", "received_at")
    return quotes.select("symbol", *[f"quote.{name}" for name in fields])
