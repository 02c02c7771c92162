"""Detect likely feed errors in prices that pass row-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.functions.numeric import exceeds, percent_change, ratio
from barscope.functions.rolling import rolling_deviation
from barscope.operators.bars import BAR_KEY
from barscope.operators.calendar import build_trading_sessions
from barscope.operators.ensemble import rule_votes
from barscope.operators.indicators import RETURN, engineer_features
from barscope.operators.series import DAILY, SESSION
from barscope.operators.splits import with_split_factor
from barscope.operators.statistics import with_aggregates
from barscope.operators.trends import differs_from_previous, with_segment_number
from barscope.storage.scratch import materialize

BAD_PRINT_FACTOR = 3.0

# The closes before and after a bad print must be within NEIGHBOUR_FACTOR of each other.
# The local median uses LEVEL_BARS closes on either side.
NEIGHBOUR_FACTOR = 1.5
LEVEL_BARS = 5

FROZEN_BARS = 5

# Minimum fraction and count of symbols with an anomaly for a day to be considered market-wide.
MARKET_WIDE_SHARE = 0.2
MARKET_WIDE_ANOMALIES = 3


def find_bad_prints(bars: DataFrame, min_factor: float = BAD_PRINT_FACTOR) -> DataFrame:
    """Find closes more than ``min_factor`` times above or below two similar adjacent closes.

    A real move or split persists, while a misplaced decimal point reverts the next day. It causes
    two false anomalies and inflates the standard deviation used to score the symbol's other days.
    The same threshold applies to the local median, so a valid close between two bad prints passes.
    Missing and non-positive closes are skipped.
    """
    factor = ratio("close", "sqrt(previous_close * next_close)").alias("factor")
    bad_prints = _with_bad_print_flag(bars, min_factor).filter("is_bad_print")
    return bad_prints.select(*BAR_KEY, "previous_close", "close", "next_close", factor)


def find_frozen_prices(bars: DataFrame, min_bars: int = FROZEN_BARS) -> DataFrame:
    """Find runs of at least ``min_bars`` identical closes, with the return following each run.

    A trading halt or stale feed collapses the bands to zero width, so the next price move
    breaches them however small it is.
    """
    helper_cols = {
        "_next": F.lead("close").over(DAILY.window),
        "_moved": differs_from_previous("close"),
    }
    # Most runs are a single bar; filter them early to avoid aggregating groups that get discarded.
    is_single_bar_run = F.col("_moved") & ~F.col("close").eqNullSafe(F.col("_next"))
    return (
        with_segment_number(bars.withColumns(helper_cols), F.col("_moved"))
        .filter(
            F.col("close").isNotNull() & (~is_single_bar_run | F.lit(min_bars <= 1))
        )
        .groupBy("symbol", "stretch", "close")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            F.try_sum("volume").alias("volume"),
            percent_change("max_by(_next, date)", "close").alias("next_return_pct"),
        )
        .filter(F.col("bars") >= min_bars)
        .select(
            "symbol",
            "start_date",
            "end_date",
            "bars",
            "close",
            "volume",
            "next_return_pct",
        )
    )


def triage_anomalies(
    bars: DataFrame, splits: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Label each anomaly from the rule-based ensemble with the first matching cause.

    - ``bad_price``: the current or previous close is a bad print or is not positive.
    - ``split``: a stock split occurred since the previous bar.
    - ``stale_price``: sessions are missing before the bar, or the price had been frozen.
    - ``market_wide``: many symbols have an anomaly that day.
    - ``own_event``: none of the above; a symbol-specific event that warrants analyst review.
    """
    window = DAILY.window
    session_bars = bars.join(
        F.broadcast(build_trading_sessions(calendar).select("date", "session")),
        "date",
        "left",
    )
    flagged = _with_bad_print_flag(
        with_split_factor(session_bars, splits), BAD_PRINT_FACTOR
    ).withColumns(
        {
            "_is_bad": F.expr("is_bad_print OR close <= 0"),
            "_is_frozen": rolling_deviation("close", FROZEN_BARS, DAILY.window_sql)
            == 0,
        }
    )
    has_session_gap = F.col("session") - F.lag("session").over(window) > 1
    symbol_cause = (
        F.when(F.col("_is_bad") | F.lag("_is_bad").over(window), "bad_price")
        .when(F.col("factor") != F.lag("factor").over(window), "split")
        .when(has_session_gap | F.lag("_is_frozen").over(window), "stale_price")
    )
    output_cols = (*BAR_KEY, RETURN, "anomaly_score", "severity")
    scored = rule_votes(engineer_features(flagged.withColumn("cause", symbol_cause)))
    materialized = materialize(scored.select(*output_cols, "is_anomaly", "cause"))

    session_aggs = {
        "_anomalies": "count_if(is_anomaly)",
        "_share": "avg(int(is_anomaly))",
    }
    is_market_wide = F.expr(
        f"_share >= {MARKET_WIDE_SHARE} AND _anomalies >= {MARKET_WIDE_ANOMALIES}"
    )
    cause = F.coalesce(
        "cause", F.when(is_market_wide, "market_wide").otherwise("own_event")
    )
    anomalies = with_aggregates(materialized, session_aggs, SESSION).filter(
        "is_anomaly"
    )
    return anomalies.select(*output_cols, cause.alias("cause"))


def _with_bad_print_flag(bars: DataFrame, min_factor: float) -> DataFrame:
    positive_close = "(if(close > 0, close, NULL))"
    window = DAILY.window_sql
    centred_window = (
        f"{window} ROWS BETWEEN {LEVEL_BARS} PRECEDING AND {LEVEL_BARS} FOLLOWING"
    )
    neighbour_cols = {
        "previous_close": F.expr(f"lag{positive_close} IGNORE NULLS OVER ({window})"),
        "next_close": F.expr(f"lead{positive_close} IGNORE NULLS OVER ({window})"),
        "_near": F.expr(
            f"sort_array(collect_list{positive_close} OVER ({centred_window}))"
        ),
    }
    median = "get(_near, int((size(_near) - 1) / 2)) / 2 + get(_near, int(size(_near) / 2)) / 2"
    lower = "least(previous_close, next_close)"
    upper = "greatest(previous_close, next_close)"
    is_comparable = F.expr(
        "close > 0 AND previous_close IS NOT NULL AND next_close IS NOT NULL"
    )
    has_reverted = ~exceeds(f"{upper} / {lower}", NEIGHBOUR_FACTOR)
    too_high = exceeds(f"close / greatest({upper}, {median})", min_factor)
    too_low = exceeds(f"try_divide(least({lower}, {median}), close)", min_factor)
    is_bad_print = is_comparable & has_reverted & (too_high | too_low)
    return (
        bars.withColumns(neighbour_cols)
        .withColumn("is_bad_print", is_bad_print)
        .drop("_near")
    )
