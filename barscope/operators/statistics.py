"""Add series-level statistics to each row.

Bounded series use a window, which reuses the indicators' shuffle and sort. Unbounded series are
aggregated and joined back; their input is read several times and should be cheap to scan.
Null and non-finite values are excluded from every statistic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.functions.numeric import finite, quoted, zscore
from barscope.operators.joins import join_group_stats
from barscope.operators.quantiles import GROUP_SIZE, exact_quantiles
from barscope.operators.series import Series


def with_aggregates(
    df: DataFrame, aggregates: Mapping[str, str], series: Series
) -> DataFrame:
    """Add SQL aggregates with fixed-size state, such as counts, means and standard deviations."""
    if series.bounded:
        window = f"{series.window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return df.withColumns(
            {
                name: F.expr(f"{expr} OVER ({window})")
                for name, expr in aggregates.items()
            }
        )
    agg_cols = [F.expr(expr).alias(name) for name, expr in aggregates.items()]
    return join_group_stats(df, df.groupBy(*series.keys).agg(*agg_cols), series.keys)


def with_moments(df: DataFrame, column: str, series: Series) -> DataFrame:
    """Add ``series_mean`` and the sample standard deviation ``series_deviation``."""
    values_df = df.withColumn("_value", finite(quoted(column)))
    moments = {"series_mean": "avg(_value)", "series_deviation": "stddev_samp(_value)"}
    return with_aggregates(values_df, moments, series).drop("_value")


def with_quantiles(
    df: DataFrame, column: str, quantiles: Mapping[str, float], series: Series
) -> DataFrame:
    """Add exact, linearly interpolated quantiles, and the number of values as ``group_size``."""
    if not series.bounded:
        return join_group_stats(
            df, exact_quantiles(df, column, series.keys, quantiles), series.keys
        )
    values_df = df.withColumn("_value", finite(quoted(column)))
    probs = ", ".join(f"{float(p)}D" for p in quantiles.values())
    aggregates = {
        GROUP_SIZE: "count(_value)",
        "_all": f"percentile(_value, array({probs}))",
    }
    quantile_cols = {name: F.get("_all", index) for index, name in enumerate(quantiles)}
    return (
        with_aggregates(values_df, aggregates, series)
        .withColumns(quantile_cols)
        .drop("_value", "_all")
    )


def standardize(
    df: DataFrame, column_map: Mapping[str, str], series: Series
) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1 within each series.

    ``column_map`` maps input columns to output columns; inputs missing from ``df`` are
    skipped. Missing values are treated as 0, and a constant column becomes all 0.
    """
    values = {
        output_col: F.coalesce(finite(quoted(input_col)), F.lit(0.0))
        for input_col, output_col in column_map.items()
        if input_col in df.columns
    }
    means = {f"_mean_{name}": f"avg({quoted(name)})" for name in values}
    stddevs = {f"_deviation_{name}": f"stddev_pop({quoted(name)})" for name in values}
    zscores = {
        name: F.coalesce(zscore(*map(quoted, (name, mean, stddev))), F.lit(0.0))
        for name, mean, stddev in zip(values, means, stddevs, strict=True)
    }
    stats_df = with_aggregates(df.withColumns(values), means | stddevs, series)
    return stats_df.withColumns(zscores).drop(*means, *stddevs)
