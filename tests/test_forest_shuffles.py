"""Tests that forests, being far larger than their bars, are shuffled rarely and in small tasks."""

from __future__ import annotations

from datetime import date
from barscope.learning.forests import fit_forests, score_with_forests
from barscope.operators.series import INTRADAY
from barscope.settings import ForestSettings
from barscope.storage.scratch import materialize
from tests.comparing import assert_same_rows
from tests.plans import get_shuffles

SETTINGS = ForestSettings(trees=10)


def test_forests_are_not_shuffled_to_look_up_series_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    ticks = session.range(9000).selectExpr(
        "if(id < 100, 'short', 'long') AS symbol",
        "timestamp_seconds(id) AS bar_time",
        "id AS tick_id",
        "sin(id) AS daily_return_pct",
    )
    models = materialize(fit_forests(ticks, INTRADAY, SETTINGS))
    scored = score_with_forests(ticks, models, INTRADAY)
    shuffled_columns = [
        shuffle.columns
        for shuffle in get_shuffles(scored)
        if "forest" in shuffle.columns
    ]
    assert len(shuffled_columns) == 2 and all(
        {"_block", "_relay"} & columns for columns in shuffled_columns
    )
    assert_same_rows(scored, score_with_forests(ticks, models), 0)
