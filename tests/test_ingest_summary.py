"""Tests that the ingest summary bounds rows per task, as exact counts need one group per delivery."""

from __future__ import annotations

from pathlib import Path

from barscope.operators import partitions
from barscope.plans import feeds
from tests.comparing import assert_same_rows, run_reference_query
from tests.plans import get_shuffles, get_operator_names


def test_deliveries_are_repartitioned_before_aggregation(
    spark, awkward_tables, monkeypatch
):
    size_bytes = Path(awkward_tables, "daily_bars.parquet").stat().st_size
    monkeypatch.setattr(partitions, "BAR_BYTES_PER_TASK", size_bytes / 10)
    summary = feeds.ingest_summary(spark, awkward_tables)
    execution_order = get_operator_names(summary)[::-1]
    assert execution_order.index("Exchange") < execution_order.index("HashAggregate")
    assert get_shuffles(summary)[-1].tasks >= 10
    assert_same_rows(summary, run_reference_query(awkward_tables, "ingest_summary"))
