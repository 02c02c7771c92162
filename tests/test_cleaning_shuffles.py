"""Tests for the shuffles the cleaning job performs before validating bars."""

from __future__ import annotations

from barscope.jobs import cleaning
from barscope.plans.market import Market
from tests.plans import get_operator_names


def test_unioned_feeds_are_not_shuffled_for_large_watchlist(spark, awkward_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    market = Market(session, awkward_tables)
    operators = get_operator_names(cleaning._union_feeds(market.source, market.run))
    assert operators.index("Union") < operators.index("Exchange")
