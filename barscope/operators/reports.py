"""Datasets for the report's charts and sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barscope.functions.labels import display_symbol, score_label, signed_percent
from barscope.functions.numeric import TOLERANCE, quoted, round_half_even
from barscope.operators.bars import BAR_KEY
from barscope.operators.ensemble import ANOMALY_VOTES, SEVERITIES, is_alert
from barscope.operators.indicators import RETURN, drop_null_returns
from barscope.operators.ordering import with_position
from barscope.storage.scratch import materialize, materialize_with_metrics

HISTOGRAM_BINS = 40
SIGMA_BAND_DEVIATIONS = 2

LISTING_COLUMNS = (
    "symbol",
    "company",
    "date",
    "close",
    RETURN,
    "anomaly_score",
    "severity",
    "anomaly_direction",
)

# Aggregates for the per-symbol datasets. All sheet measures except the first are rounded.
RETURN_MEASURES = {
    "bars": f"count({RETURN})",
    "mean_return": f"avg({RETURN})",
    "return_deviation": f"stddev_samp({RETURN})",
}
SHEET_MEASURES = {
    "trading_days": "count(close)",
    "avg_close": "avg(close)",
    "min_close": "min(close)",
    "max_close": "max(close)",
    "avg_daily_return": f"avg({RETURN})",
    "avg_volatility": "avg(volatility_20d)",
    "avg_volume_ratio": "avg(volume_ratio)",
}


class SymbolSummary:
    """All per-symbol aggregates for a report, computed in a single pass over the bars."""

    def __init__(self, market_data: DataFrame, anomalies: DataFrame) -> None:
        combined = market_data.withColumn("_is_bar", F.lit(True)).unionByName(
            anomalies.selectExpr("symbol", "false AS _is_bar"), allowMissingColumns=True
        )
        presence_flags = {
            "has_bars": "bool_or(_is_bar)",
            "has_anomalies": "bool_or(NOT _is_bar)",
        }
        self._symbols, self._counts = materialize_with_metrics(
            _aggregate_by_symbol(
                combined, RETURN_MEASURES | SHEET_MEASURES | presence_flags
            ),
            panels=F.count_if("has_bars"),
            lanes=F.count_if("has_anomalies"),
        )
        self.has_anomalies = self._counts["lanes"] > 0

    def return_sigma_bands(self) -> DataFrame:
        return _compute_sigma_bands(self._symbols)

    def sheet(self) -> DataFrame:
        return _format_stats_sheet(self._symbols.filter("has_bars"))

    def numbered(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return panel indexes, lane indexes and the volatility ranking using a single sort."""
        entries = self._symbols.selectExpr(
            "symbol",
            "stack(3, 0, has_bars, NULL, 1, has_anomalies, NULL, 2, has_bars, avg_volatility) "
            "AS (list, is_listed, avg_volatility)",
        )
        order_by = ["list", F.desc_nulls_last("avg_volatility"), "symbol"]
        indexed = with_position(entries.filter("is_listed"), order_by, start=0)
        panels, lanes, ranking = (
            indexed.filter(f"list = {list_id}") for list_id in range(3)
        )
        first_lane = self._counts["panels"]
        first_rank = sum(self._counts.values())
        return (
            panels.selectExpr("symbol", "int(position) AS panel"),
            lanes.selectExpr("symbol", f"int(position - {first_lane}) AS lane"),
            ranking.selectExpr(
                "symbol", "avg_volatility", f"position + 1 - {first_rank} position"
            ),
        )


def overlay_anomalies(market_data: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Left join the score and severity of stored anomalies onto the bars.

    Symbol is the only equi-join key, so bars already partitioned by symbol are not reshuffled.
    The number of anomalies checked against each bar's date is bounded by the calendar.
    """
    scores = anomalies.selectExpr(
        "symbol AS _symbol", "date AS _date", "anomaly_score", "severity"
    )
    join_condition = F.expr("symbol = _symbol AND datediff(date, _date) = 0")
    columns = dict.fromkeys(
        [*BAR_KEY, *market_data.columns, "anomaly_score", "severity"]
    )
    joined = market_data.join(scores, join_condition, "left").selectExpr(
        *map(quoted, columns)
    )
    is_anomaly = F.coalesce(F.col("anomaly_score") >= ANOMALY_VOTES, F.lit(False))
    return joined.withColumn("is_anomaly", is_anomaly)


def number_symbols(
    df: DataFrame, output_col: str, limit: int | None = None
) -> DataFrame:
    """Number distinct symbols from 0 in code point order, keeping at most ``limit`` if set."""
    symbols = df.select("symbol").distinct()
    if limit is not None:
        symbols = symbols.orderBy("symbol").limit(limit)
    numbered = with_position(symbols, ["symbol"], output_col, start=0)
    return numbered.withColumn(output_col, F.col(output_col).cast("int"))


def build_price_history(
    market_data: DataFrame, anomalies: DataFrame, max_symbols: int | None = None
) -> DataFrame:
    """Return closes, moving averages and anomaly markers for up to ``max_symbols`` panels."""
    return price_panels(
        market_data, anomalies, number_symbols(market_data, "panel", max_symbols)
    )


def price_panels(
    market_data: DataFrame, anomalies: DataFrame, panels: DataFrame
) -> DataFrame:
    marker = F.when(F.col("is_anomaly"), F.col("close")).alias("anomaly_close")
    flagged = overlay_anomalies(market_data.join(panels, "symbol"), anomalies)
    return flagged.select(*BAR_KEY, "panel", "close", "ma_20", marker)


def return_histogram(bars: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count each symbol's daily returns in equal-width bins from min to max, including empty bins.

    Bins are left-closed and right-open, except the last, which is closed. Constant returns use a
    range of width 1 centred on their value.
    """
    window = Window.partitionBy("symbol")
    value = F.col(RETURN)
    min_return = F.col("_least")
    max_return = F.col("_greatest")
    margin = F.when(max_return - min_return < TOLERANCE, 0.5).otherwise(0.0)
    low = F.col("_low")
    width = F.col("_width")
    bin_index = F.col("bin")
    bin_counts = (
        drop_null_returns(bars)
        .withColumns(
            {
                "_least": F.min(value).over(window),
                "_greatest": F.max(value).over(window),
            }
        )
        .withColumn("_low", min_return - margin)
        .withColumn("_width", (max_return + margin - low) / bins)
        .withColumn(
            "bin", F.least(F.floor((value - low) / width + TOLERANCE), F.lit(bins - 1))
        )
        .groupBy("symbol", low, width, bin_index)
        .count()
        .groupBy("symbol", low, width)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_index, "count"))).alias(
                "_counts"
            )
        )
    )
    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "symbol",
        bin_index,
        (low + bin_index * width).alias("bin_low"),
        (low + (bin_index + 1) * width).alias("bin_high"),
        F.coalesce(F.try_element_at("_counts", bin_index), F.lit(0)).alias("bars"),
    )


def return_sigma_bands(bars: DataFrame) -> DataFrame:
    """Compute each symbol's mean return and bands at +/- two sample standard deviations."""
    return _compute_sigma_bands(_aggregate_by_symbol(bars, RETURN_MEASURES))


def rank_by_volatility(market_data: DataFrame) -> DataFrame:
    """Rank symbols by descending average volatility; those with too little history come last."""
    averages = market_data.groupBy("symbol").agg(
        F.avg("volatility_20d").alias("avg_volatility")
    )
    # A sort samples its input first, so materialize the averages to avoid computing them twice.
    return with_position(
        materialize(averages), [F.desc_nulls_last("avg_volatility"), "symbol"]
    )


def build_symbol_stats_sheet(market_data: DataFrame) -> DataFrame:
    """Compute per-symbol price, return, volatility and volume statistics to two decimal places."""
    return _format_stats_sheet(_aggregate_by_symbol(market_data, SHEET_MEASURES))


def anomaly_listing(anomalies: DataFrame) -> DataFrame:
    return anomalies.select(
        *[name for name in LISTING_COLUMNS if name in anomalies.columns]
    )


def severity_counts(anomalies: DataFrame) -> DataFrame:
    return anomalies.groupBy("symbol", "severity").agg(F.count("*").alias("anomalies"))


def count_anomalies_by_symbol(anomalies: DataFrame) -> DataFrame:
    company = F.min_by("company", "date").alias("company")
    return anomalies.groupBy("symbol").agg(company, F.count("*").alias("anomalies"))


def get_critical_anomalies(anomalies: DataFrame) -> DataFrame:
    return anomalies.filter(F.col("severity") == SEVERITIES[-1]).select(
        *BAR_KEY,
        signed_percent(RETURN).alias("return_label"),
        score_label("anomaly_score").alias("score_label"),
        "anomaly_direction",
    )


def build_anomaly_timeline(anomalies: DataFrame) -> DataFrame:
    """Assign one lane per symbol and label severe anomalies. Reads the input more than once."""
    return anomaly_lanes(anomalies, number_symbols(anomalies, "lane"))


def anomaly_lanes(anomalies: DataFrame, lanes: DataFrame) -> DataFrame:
    label = F.when(is_alert(), signed_percent(RETURN, places=1)).alias("label")
    return anomalies.join(lanes, "symbol").select(*BAR_KEY, "severity", "lane", label)


def _aggregate_by_symbol(bars: DataFrame, measures: dict[str, str]) -> DataFrame:
    aggregates = (F.expr(f"{expr} AS {name}") for name, expr in measures.items())
    return bars.groupBy("symbol").agg(*aggregates)


def _compute_sigma_bands(symbol_stats: DataFrame) -> DataFrame:
    half_width = f"return_deviation * {SIGMA_BAND_DEVIATIONS}"
    return symbol_stats.filter("bars > 0").select(
        "symbol",
        display_symbol("symbol").alias("label"),
        "bars",
        "mean_return",
        F.expr(f"mean_return - {half_width} AS lower_band"),
        F.expr(f"mean_return + {half_width} AS upper_band"),
    )


def _format_stats_sheet(symbol_stats: DataFrame) -> DataFrame:
    count_col, *measure_cols = SHEET_MEASURES
    rounded = [round_half_even(name, 2).alias(name) for name in measure_cols]
    return symbol_stats.select("symbol", count_col, *rounded)
