"""Invariant tests for models and approximate queries that have no exact expected result."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from barscope.learning import convergence, forests, peer_groups, shocks
from barscope.operators.series import DAILY, INTRADAY, MARKET
from barscope.plans import feeds, intraday, prices
from barscope.settings import ForestSettings
from barscope.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql, run_reference_query
from tests.markets import create_dataframe
from tests.plain_forest import assert_forests_agree, compute_reference_scores, top_share

FEATURES = list(ForestSettings.features)
SPLIT = date(2024, 7, 1)
SMALL_FOREST_SETTINGS = ForestSettings(trees=5, sample_size=32)


@pytest.fixture(params=["awkward_tables", "small_tables"])
def few_symbols(request):
    """Return a small dataset for tests that fit the slow reference forest per symbol."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def join_with_reference(
    result_df, data_dir, query_name="market_data", join_keys=("symbol", "date")
) -> pd.DataFrame:
    """Join a result to the reference query output, asserting a one-to-one match and no nulls."""
    actual = result_df.toArrow().to_pandas()
    expected = run_reference_query(data_dir, query_name).to_pandas()
    assert len(actual) == len(expected)
    merged = expected.merge(
        actual, on=list(join_keys), validate="one_to_one", suffixes=("", "_ours")
    )
    assert len(merged) == len(expected) and not actual.isna().any(axis=None)
    return merged


def to_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[FEATURES].fillna(0).to_numpy()


def standardise_features(pdf: pd.DataFrame) -> np.ndarray:
    by_symbol = pdf[FEATURES].fillna(0).groupby(pdf.symbol)
    stddevs = by_symbol.transform("std", ddof=0)
    centred = to_feature_matrix(pdf) - by_symbol.transform("mean")
    return (centred / stddevs).where(stddevs >= 1e-9, 0).to_numpy()


def check_forest_and_get_outliers(pdf: pd.DataFrame) -> pd.DataFrame:
    """Check scores and flags against the reference forest; return rows with any |z-score| > 8."""
    assert pdf.forest_score.between(0, 1, inclusive="right").all()
    assert pdf.flag_iforest.equals(
        pdf.groupby("symbol").forest_score.transform(top_share)
    )
    long_series = [series for _, series in pdf.groupby("symbol") if len(series) >= 200]
    actual = pd.concat(long_series)
    ref_scores = [
        compute_reference_scores(to_feature_matrix(series)) for series in long_series
    ]
    ref_flags = np.concatenate([top_share(scores) for scores in ref_scores])
    assert_forests_agree(
        actual.forest_score, actual.flag_iforest, np.concatenate(ref_scores), ref_flags
    )
    is_outlier = (np.abs(standardise_features(actual)) > 8).any(axis=1)
    return actual.assign(plain_flag=ref_flags)[is_outlier]


def get_validated_tick_scores(spark, data_dir) -> pd.DataFrame:
    """Run the intraday detection job, validate its rule scores and return the scored ticks."""
    scored_df = intraday.intraday_detection_job(spark, data_dir)
    pdf = join_with_reference(scored_df, data_dir, "intraday_features", ["tick_id"])
    assert (pdf.anomaly_score == pdf.rule_score + pdf.flag_iforest).all()
    expected = (
        run_reference_query(data_dir, "intraday_rule_votes")
        .to_pandas()
        .set_index("tick_id")
    )
    actual = pdf[pdf.rule_score >= 2].set_index("tick_id")
    assert actual.rule_score.to_dict() == expected.anomaly_score.to_dict()
    return pdf


def test_intraday_forests_match_reference_and_flag_outliers(spark, medium_tables):
    outliers = check_forest_and_get_outliers(
        get_validated_tick_scores(spark, medium_tables)
    )
    assert outliers.flag_iforest.sum() >= 0.9 * len(outliers)


def test_flags_match_reference_when_outliers_exceed_contamination_rate(
    spark, awkward_tables
):
    outliers = check_forest_and_get_outliers(
        get_validated_tick_scores(spark, awkward_tables)
    )
    assert (
        outliers.flag_iforest.equals(outliers.plain_flag)
        and not outliers.plain_flag.all()
    )


def test_scores_are_independent_of_partitioning_row_order_and_other_symbols(
    spark, awkward_tables
):
    bars = spark.createDataFrame(run_reference_query(awkward_tables, "market_data"))
    symbol_df = (
        bars.where("symbol = 'PLAIN.NS'").repartition(5).sortWithinPartitions("close")
    )
    expected_df = forests.add_forest_flags(bars).where("symbol = 'PLAIN.NS'")
    assert_same_rows(forests.add_forest_flags(symbol_df), expected_df, tolerance=0)


def test_forest_uses_available_features_and_requires_at_least_one(
    spark, awkward_tables
):
    bars = spark.createDataFrame(run_reference_query(awkward_tables, "market_data"))
    assert (
        forests.add_forest_flags(bars.drop(*FEATURES[1:])).where("flag_iforest").count()
        > 0
    )
    with pytest.raises(ValueError, match="at least one"):
        forests.add_forest_flags(bars.drop(*FEATURES))


def test_block_scoring_matches_single_task_scoring(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(forests, "COPIES_PER_RELAY", 3)
    ticks = spark.createDataFrame(
        run_reference_query(awkward_tables, "intraday_features")
    )
    blockwise_df = forests.add_forest_flags(ticks, replace(INTRADAY, block_rows=60))
    single_task_df = forests.add_forest_flags(ticks, replace(INTRADAY, bounded=True))
    assert_same_rows(blockwise_df, single_task_df, tolerance=0)


def test_training_sample_spans_full_range_of_long_series(spark):
    drift_df = spark.range(60_000).select(
        F.lit("HOT").alias("symbol"),
        F.lit(0).alias("bar_time"),
        F.col("id").alias("tick_id"),
        F.col("id").cast("double").alias("volume_ratio"),
    )
    scored_df = forests.add_forest_flags(
        drift_df, INTRADAY, ForestSettings(sample_size=64)
    )
    flagged_ids = np.array(
        [row.tick_id for row in scored_df.where("flag_iforest").collect()]
    )
    assert scored_df.count() == 60_000
    assert (flagged_ids < 3000).any() and (flagged_ids > 57_000).any()
    assert not ((flagged_ids > 3000) & (flagged_ids < 57_000)).any()


@pytest.mark.parametrize("series", [DAILY, MARKET], ids=["per symbol", "pooled"])
def test_saved_forest_scores_match_newly_fitted_forest(
    spark, awkward_tables, warehouse, series
):
    bars = spark.createDataFrame(run_reference_query(awkward_tables, "market_data"))
    model_table = warehouse.table("models", ["train_rows"])
    model_table.replace(forests.fit_forests(bars, series, SMALL_FOREST_SETTINGS))
    expected_df = forests.add_forest_flags(bars, series, SMALL_FOREST_SETTINGS)
    actual_df = forests.score_with_forests(bars, model_table.read(), series)
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df, tolerance=0)


def test_series_without_fitted_forest_is_returned_unflagged(spark, awkward_tables):
    bars = spark.createDataFrame(run_reference_query(awkward_tables, "market_data"))
    models_df = forests.fit_forests(bars, settings=SMALL_FOREST_SETTINGS, min_rows=50)
    (row,) = forests.score_with_forests(
        bars.where("symbol = 'TWO.NS'"), models_df
    ).collect()
    assert (row.forest_score, row.cutoff, row.flag_iforest) == (None, None, False)


def compute_roc_auc(is_event: pd.Series, score: pd.Series) -> float:
    event_count = is_event.sum()
    return (score.rank()[is_event].mean() - (event_count + 1) / 2) / (
        len(score) - event_count
    )


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def assert_clustering_quality(pdf: pd.DataFrame) -> None:
    points = pdf[peer_groups.SCALED_COLUMNS].to_numpy()
    means = pdf.groupby("cluster")[peer_groups.SCALED_COLUMNS].mean()
    assert list(means.index) == [0, 1, 2] and means.z_volatility.is_monotonic_increasing
    distances = compute_squared_distances(points, means.to_numpy())
    assert np.mean(distances.argmin(axis=1) == pdf.cluster) >= 0.99
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(points, 3, replace=False)
        for _ in range(40):
            assignments = compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = pd.DataFrame(points).groupby(assignments).mean().to_numpy()
        assert (
            distances.min(axis=1).sum()
            <= 1.05 * compute_squared_distances(points, centroids).min(axis=1).sum()
        )


def create_symbol_features(spark, points):
    schema = ", ".join(
        ["symbol string", *[f"{name} double" for name in peer_groups.CLUSTER_FEATURES]]
    )
    return create_dataframe(
        spark, [(f"S{i}", *point) for i, point in enumerate(points)], schema
    )


def test_kmeans_finds_small_distant_cluster(spark, monkeypatch):
    monkeypatch.setattr(peer_groups, "POINTS_PER_TASK", 2000)
    centroids = np.repeat([0.0, 7.0, 300.0], [3000, 2500, 3])[:, None]
    points = centroids + np.random.default_rng(1).normal(size=(len(centroids), 3))
    pdf = (
        peer_groups.cluster_symbols(create_symbol_features(spark, points))
        .toArrow()
        .to_pandas()
    )
    assert pdf.groupby("cluster").size().tolist() == [3000, 2500, 3]
    assert_clustering_quality(pdf)


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(convergence, "GIVE_UP_AFTER", 1)
    with pytest.raises(convergence.NotConvergedError, match="k-means"):
        peer_groups.cluster_symbols(
            create_symbol_features(spark, [(i, 1, 1) for i in range(9)])
        )


def test_shock_classifier_converges_to_near_zero_gradient(spark):
    rng = np.random.default_rng(4)
    signals = rng.lognormal([0.5, 0.5, 0, 1], 0.7, (20_000, 4))
    is_shock = rng.random(len(signals)) < signals[:, 0] * signals[:, 2] / 60
    pdf = pd.DataFrame(signals, columns=shocks.SHOCK_INPUTS).assign(is_shock=is_shock)
    train_df = spark.createDataFrame(pdf)
    model = shocks.fit_shock_model(train_df)
    scored = shocks.with_shock_probability(train_df, model).toArrow().to_pandas()
    errors = scored.probability - scored.is_shock
    assert abs(errors.sum()) < 0.1
    for threshold, weight in (
        model.where("signal = 'volume_ratio'").select("above", "weight").collect()
    ):
        assert (
            abs(
                errors[scored.volume_ratio > threshold].sum()
                + shocks.PRIOR_PRECISION * weight
            )
            < 0.1
        )


def test_two_distinct_points_form_two_clusters(spark):
    rows = peer_groups.cluster_symbols(
        create_symbol_features(spark, [(5, 1, 1), (1, 1, 1), (5, 1, 1)])
    ).collect()
    assert {row.symbol: row.cluster for row in rows} == {"S0": 1, "S1": 0, "S2": 1}


def assert_rank_is_close(estimate: float, values: pd.Series, quantile: float) -> None:
    tolerance = 0.001 + 1 / len(values)
    assert (values < estimate - 1e-12).mean() <= quantile + tolerance
    assert (values <= estimate + 1e-12).mean() >= quantile - tolerance


def test_approx_return_quantiles_are_within_rank_tolerance(spark, tables):
    returns = run_reference_query(tables, "defined_returns").to_pandas()
    by_period = dict(
        list(returns.daily_return_pct.groupby(returns.date.astype(str).str[:7]))
    )
    by_period["all"] = returns.daily_return_pct
    rows = prices.approx_return_quantiles(spark, tables).collect()
    assert {row.period: row.n for row in rows} == {
        period: len(values) for period, values in by_period.items()
    }
    for row in rows:
        for percentile in (1, 25, 50, 75, 99):
            assert_rank_is_close(
                row[f"p{percentile:02}"], by_period[row.period], percentile / 100
            )


def test_approx_iqr_fences_report_exact_outlier_counts(spark, tables):
    by_symbol = (
        run_reference_query(tables, "intraday_features").to_pandas().groupby("symbol")
    )
    rows = intraday.approx_iqr_fences(spark, tables).collect()
    assert {row.symbol: row.n for row in rows} == by_symbol.size().to_dict()
    for row in rows:
        returns = by_symbol.get_group(row.symbol).daily_return_pct
        assert_rank_is_close(row.q1, returns, 0.25)
        assert_rank_is_close(row.q3, returns, 0.75)
        assert row.upper_fence == pytest.approx(3 * row.q3 - 2 * row.q1)
        assert (
            row.outliers == (~returns.between(row.lower_fence, row.upper_fence)).sum()
        )


def test_approx_distinct_counts_are_within_three_percent(spark, tables):
    exact = run_sql(
        tables,
        """SELECT coalesce(month, 'all') AS period, count(*) AS raw_rows,
                  count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, date)) AS bars
           FROM (SELECT *, strftime(received_at, '%Y-%m') AS month FROM daily_bars)
           WHERE symbol IS NOT NULL AND date IS NOT NULL
           GROUP BY ROLLUP (month) ORDER BY period""",
    )
    estimated = feeds.approx_ingest_summary(spark, tables).toArrow().sort_by("period")
    assert_same_rows(
        estimated.select(["period", "raw_rows"]), exact.select(["period", "raw_rows"])
    )
    for name in ("symbols", "bars"):
        np.testing.assert_allclose(estimated[name], exact[name], rtol=0.03)
