"""Streaming results must match batch results regardless of row order, restarts and replays."""

from __future__ import annotations
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from barscope.jobs.history import History
from barscope.settings import Run
from barscope.sources.tables import SCHEMAS, read_table
from barscope.streaming import intraday
from barscope.streaming.notices import ALERT_SCHEMA, NoticeOutbox
from tests.comparing import column
from tests.markets import day, evening_timestamp, create_dataframe, write_tables
from tests.warehouses import corrupt_other_partitions

RUN = Run(at=datetime(2025, 3, 10, 6, tzinfo=UTC))


def fail_next_write(folder, after_publishing: bool):
    """Make the folder's next write raise OSError just before or just after it is published."""
    original_publish = folder.publish

    def publish_with_failure(*args):
        folder.publish = original_publish
        if after_publishing:
            original_publish(*args)
        raise OSError("made to fail")

    folder.publish = publish_with_failure


def make_bar(bar_id, day_number, close, volume=1000, later_hours=0):
    prices = (close, close, close, close)
    return (
        bar_id,
        "AAA",
        day(day_number),
        *prices,
        volume,
        evening_timestamp(day(day_number), later_hours),
    )


FLAT_PRICE_BARS = [make_bar(n, n, 100.0) for n in range(30)]


@pytest.fixture
def monitoring(spark, warehouse):
    return (
        create_dataframe(spark, [("AAA", "Made-up Mills")], SCHEMAS["watchlist"]),
        warehouse,
        RUN,
    )


def test_outbox_input_file_count_does_not_grow_with_batches(spark, warehouse):
    outbox, input_files = NoticeOutbox(warehouse), []
    for n in range(20):
        alert = create_dataframe(
            spark, [("AAA", day(n), 3, "High", "Neutral", 0.0)], ALERT_SCHEMA
        )
        assert outbox.announce(alert, lambda df: df.filter(df.date >= day(n))) == 1
        input_files.append(outbox.standing_alerts().inputFiles())
    assert len(input_files[-1]) <= len(input_files[1]) and not any(
        ".json" in path for path in input_files[-1]
    )
    assert outbox.standing_alerts().count() == outbox.notices().count() == 20


def make_tick(tick_id, day_number, volume=100, close=10.0):
    timestamp = evening_timestamp(day(day_number)) + timedelta(seconds=tick_id)
    return (tick_id, "AAA", timestamp, close, close, close, close, volume, timestamp)


def test_batch_reads_only_partitions_required_by_its_windows(spark, warehouse):
    history = History.intraday(warehouse)
    ticks = [make_tick(n, n // 10) for n in range(200)]
    other_ticks = [
        (1000 + n, f"S{n % 9}", *make_tick(n, n // 10)[2:]) for n in range(200)
    ]
    for batch in (
        ticks[::2] + other_ticks,
        ticks[1::2] + ticks[:4],
        [make_tick(300, 5), make_tick(301, 19)],
    ):
        new_ticks = history.add(
            intraday._prepare_ticks(
                create_dataframe(spark, batch, SCHEMAS["intraday_bars"])
            )
        )
    counts = column(history.index.read().filter("symbol = 'AAA'"), "bars", "period")
    assert counts == [10 + (n in (5, 19)) for n in range(20)]

    read_scope = history.reach(history.periods_of(new_ticks), lookback=19)
    required_days = {day(n) for n in (3, 4, 5, 6, 7, 17, 18, 19)}
    assert corrupt_other_partitions(history.bars, "AAA", required_days) > 50
    assert (
        set(column(history.bars.read(read_scope.with_context), "day")) == required_days
    )
    assert set(column(history.bars.read(read_scope.affected), "day")) == set(
        map(day, (5, 6, 7, 19))
    )
