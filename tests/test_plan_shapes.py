"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from barscope.plans import detectors, feeds, intraday, prices, steps, studies

# Partition keys of the shuffle that deduplicates bars to their latest version.
BAR_PARTITIONING = ["hash", "symbol", "date"]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partition keys of each shuffle in reverse execution order."""
    shuffles = re.findall(r"\bExchange (\w+)(.*)", plan)
    return [
        re.findall(r"(\w+)#\d+", re.sub(r"_w\d+", "hash", keys)) for _, keys in shuffles
    ]


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return session


@pytest.mark.parametrize(
    "query",
    [
        detectors.rule_votes,
        detectors.detect_anomalies,
        detectors.sigma_clipped_outliers,
        detectors.weekly_anomalies,
        prices.rsi_zone_episodes,
        studies.anomaly_episodes,
    ],
)
def test_daily_series_operations_share_one_shuffle(verbose, awkward_tables, query):
    assert get_shuffle_keys(get_executed_plan(query(verbose, awkward_tables))) == [
        ["symbol"],
        BAR_PARTITIONING,
    ]


def test_partial_deduplication_runs_before_first_shuffle(verbose, awkward_tables):
    plan_stages = get_executed_plan(
        detectors.zscore_flags(verbose, awkward_tables)
    ).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", plan_stages[-1])


def test_rule_votes_sorts_each_series_once_without_python_udfs(verbose, awkward_tables):
    plan = get_executed_plan(detectors.rule_votes(verbose, awkward_tables))
    assert plan.split("Exchange")[0].count("Sort [") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_unused_indicators_are_not_computed(verbose, awkward_tables):
    assert not re.search(
        r"sum\(|stddev", get_executed_plan(steps.opening_gap(verbose, awkward_tables))
    )


def test_small_watchlist_is_semi_joined_before_first_shuffle(verbose, awkward_tables):
    plan = get_executed_plan(detectors.rule_votes(verbose, awkward_tables))
    assert plan.index("LeftSemi") > plan.rindex("Exchange hashpartitioning")


def test_large_watchlist_join_does_not_reshuffle_bars(spark, awkward_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(detectors.rule_votes(session, awkward_tables))
    assert "Broadcast" not in plan
    assert get_shuffle_keys(plan) == [["symbol"], BAR_PARTITIONING, ["symbol"]]


def test_feed_fallback_combines_feeds_without_extra_shuffle(verbose, awkward_tables):
    plan = get_executed_plan(feeds.feed_fallback(verbose, awkward_tables))
    assert get_shuffle_keys(plan) == [["symbol", "date"]] * 2


def test_intraday_windows_are_partitioned_by_block(verbose, awkward_tables):
    plan = get_executed_plan(intraday.intraday_features(verbose, awkward_tables))
    assert get_shuffle_keys(plan) == [["_block", "symbol"]]
