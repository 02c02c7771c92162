"""Tests that flag explanations limit rescoring and use the same forest that raised the flags."""

from __future__ import annotations

import random

from barscope.learning import isolation
from barscope.learning.forests import add_forest_flags
from barscope.learning.reasons import explain_forest_flags
from tests.comparing import assert_same_rows
from tests.markets import day, create_dataframe


def test_only_variants_of_flagged_bars_are_rescored(spark, monkeypatch):
    gauss = random.Random(1).gauss
    original_score = isolation.score
    rows = [("A", day(offset), gauss(), gauss()) for offset in range(100)]
    bars = create_dataframe(
        spark,
        rows,
        "symbol string, date date, daily_return_pct double, bb_width double",
    )
    flagged = (
        add_forest_flags(bars)
        .filter("flag_iforest")
        .select("date", "forest_score")
        .toArrow()
    )
    num_variants = 2**2 * len(flagged)

    def score_variants(forest, points):
        if points.shape[1] > num_variants:
            raise AssertionError("the whole series was scored in a pass of its own")
        return original_score(forest, points)

    monkeypatch.setattr(isolation, "score", score_variants)
    assert_same_rows(
        explain_forest_flags(bars).select("date", "forest_score"), flagged, 0
    )
