"""Discovery of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barscope.plans import (
    detectors,
    feeds,
    intraday,
    jobs,
    models,
    prices,
    reports,
    steps,
    streams,
    studies,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    jobs,
    feeds,
    steps,
    prices,
    detectors,
    models,
    reports,
    studies,
    intraday,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the plan modules' public ``(spark, data_dir) -> DataFrame`` functions by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation == "DataFrame"
