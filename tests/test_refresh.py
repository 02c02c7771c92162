"""Test that an incremental refresh matches a batch run from any state and prunes its reads."""

from __future__ import annotations

import random

import pytest

from barscope.jobs.detection import run_detection_job
from barscope.jobs.features import run_feature_job
from barscope.jobs.refresh import Refresh, refresh_anomalies, refresh_market_data
from barscope.settings import Run
from barscope.sources.folder import SourceFolder
from barscope.sources.tables import SCHEMAS
from barscope.storage.table import MissingTableError
from barscope.streaming.notices import announce_alerts
from tests.markets import day, evening_timestamp, create_dataframe, generate_random_bars
from tests.warehouses import assert_matches_batch_run, corrupt_other_partitions

RUN = Run(at=evening_timestamp(day(400)))


def generate_deliveries(symbol: str, days, delay_hours: int = 0) -> list[tuple]:
    """Generate raw daily bars from a random walk, with a price and volume spike on day 30."""
    bars = generate_random_bars(
        random.Random(f"{symbol}{delay_hours}"), max(31, max(days) + 1)
    )
    bars[30] = (*(price * 1.5 for price in bars[30][:4]), bars[30][4] * 20)
    return [
        (n, symbol, day(n), *bars[n], evening_timestamp(day(n), delay_hours))
        for n in days
    ]


@pytest.fixture
def delivered(spark):
    return lambda rows: create_dataframe(spark, rows, SCHEMAS["daily_bars"])


@pytest.fixture
def listed(spark):
    return lambda *symbols: create_dataframe(
        spark, [(symbol, None) for symbol in symbols], SCHEMAS["watchlist"]
    )


def create_source(deliveries, watchlist) -> SourceFolder:
    tables = {"daily_bars": deliveries, "watchlist": watchlist}
    return SourceFolder(deliveries.sparkSession, "unused", stand_ins=tables)


@pytest.mark.parametrize("streamed_first", [True, False])
def test_correction_after_batch_run_preserves_rows(
    warehouse, delivered, listed, streamed_first
):
    rows = generate_deliveries("A", range(60))
    correction = generate_deliveries("A", [5], 9)
    watchlist = listed("A")
    if streamed_first:
        refresh_anomalies(delivered(rows[:20]), watchlist, warehouse, RUN)
    source = create_source(delivered(rows), watchlist)
    run_feature_job(source, warehouse, RUN, keep_bars=not streamed_first)
    run_detection_job(warehouse, RUN)
    refresh_anomalies(delivered(correction), watchlist, warehouse, RUN)
    assert_matches_batch_run(warehouse, rows + correction, watchlist, RUN)


@pytest.mark.parametrize("options", [{}, {"keep_bars": True, "fill": "pad"}])
def test_refresh_raises_when_existing_rows_cannot_be_rebuilt(
    warehouse, delivered, listed, options
):
    rows = generate_deliveries("A", range(9))
    watchlist = listed("A")
    run_feature_job(
        create_source(delivered(rows[:-1]), watchlist), warehouse, RUN, **options
    )
    announce_alerts(delivered(rows[-1:]), watchlist, warehouse, RUN)
    with pytest.raises(MissingTableError, match="bar_store"):
        refresh_market_data(delivered(rows[-1:]), watchlist, warehouse, RUN)
    assert warehouse.market_data.read().count() == 7


def test_refresh_backfills_added_symbol_and_deletes_removed_symbol(
    warehouse, delivered, listed
):
    rows = [row for symbol in "ABC" for row in generate_deliveries(symbol, range(40))]
    refresh_anomalies(delivered(rows), listed("A", "B"), warehouse, RUN)
    changes_df = refresh_anomalies(delivered([]), listed("B", "C"), warehouse, RUN)
    actions = set(changes_df.select("symbol", "action").collect())
    assert actions == {("A", "deleted"), ("C", "inserted")}
    assert_matches_batch_run(warehouse, rows, listed("B", "C"), RUN)


def test_partially_applied_watchlist_change_can_be_reverted(
    warehouse, delivered, listed
):
    refresh_market_data(
        delivered(generate_deliveries("A", range(9))), listed("A"), warehouse, RUN
    )
    Refresh(
        delivered([]), listed("B"), warehouse, RUN, "market_data"
    ).update_market_data()
    assert warehouse.market_data.read().isEmpty()
    refresh_market_data(delivered([]), listed("A"), warehouse, RUN)
    assert warehouse.market_data.read().count() == 8


def test_future_dated_bar_is_deferred_until_its_date(warehouse, delivered, listed):
    rows = generate_deliveries("A", range(31)) + generate_deliveries("B", range(29))
    watchlist = listed("A", "B")
    refresh_anomalies(
        delivered(rows), watchlist, warehouse, Run(at=evening_timestamp(day(29)))
    )
    assert warehouse.market_data.read().count() == 29 + 28
    next_run = Run(at=evening_timestamp(day(30)))
    changes_df = refresh_anomalies(delivered([]), watchlist, warehouse, next_run)
    assert {row.symbol for row in changes_df.collect()} == {"A"}
    assert_matches_batch_run(warehouse, rows, watchlist, next_run)


def test_new_bar_reads_only_partitions_in_49_bar_lookback(warehouse, delivered, listed):
    rows = [
        row for symbol in "BCDEFA" for row in generate_deliveries(symbol, range(200))
    ]
    watchlist = listed(*"ABCDEF")
    refresh_market_data(delivered(rows[:-1]), watchlist, warehouse, RUN)
    months = [day(i).replace(day=1) for i in range(199 - 49, 200)]
    assert corrupt_other_partitions(warehouse.bar_store, "A", months) > 10
    assert corrupt_other_partitions(warehouse.market_data, "A", months[-1:]) > 10

    (change,) = refresh_market_data(
        delivered(rows[-1:]), watchlist, warehouse, RUN
    ).collect()
    assert (change.symbol, change.date, change.action) == ("A", day(199), "inserted")
    assert change.ma_50 == pytest.approx(sum(row[6] for row in rows[-50:]) / 50)
