"""Helpers for inspecting the shuffles and operators in a DataFrame's physical plan."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class Shuffle(NamedTuple):
    columns: set[str]
    tasks: int


def get_shuffles(df: DataFrame) -> list[Shuffle]:
    """Return the plan's shuffles, ordered from downstream to upstream."""
    return [
        Shuffle(
            set(node.schema().fieldNames()), node.outputPartitioning().numPartitions()
        )
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    ]


def get_operator_names(df: DataFrame) -> list[str]:
    """Return the physical operator names in pre-order (parents before children)."""
    return [
        node.nodeName().strip()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
    ]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and count the rows written by shuffles that include the column."""
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames()
    )


def _walk_plan(plan) -> Iterator:
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    while plan.nodeName().endswith("QueryStage"):
        plan = plan.plan()
    yield plan
    children = plan.children()
    for index in range(children.size()):
        yield from _walk_plan(children.apply(index))
