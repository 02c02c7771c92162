"""Small market datasets for tests. All symbols, companies, prices and malformed text are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barscope.sources.tables import OHLCV_SCHEMA, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
BAR_SCHEMA = f"symbol string, date date, {OHLCV_SCHEMA}"
FIRST_DAY = date(2024, 1, 1)
HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def evening_timestamp(base_date: date, offset_hours: float = 0) -> datetime:
    return datetime.combine(base_date, time(18), UTC) + timedelta(hours=offset_hours)


def create_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(fields)
        }
    )


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_daily_bars(
    spark: SparkSession,
    closes: Sequence[float | None],
    volumes: Sequence[int | None] | None = None,
    symbol: str = "AAA",
) -> DataFrame:
    """Create daily bars with open = close - 0.5, high = close + 1 and low = close - 1."""
    rows = []
    for index, close in enumerate(closes):
        open_high_low = (
            (None,) * 3 if close is None else (close - 0.5, close + 1, close - 1)
        )
        rows.append(
            (
                symbol,
                day(index),
                *open_high_low,
                close,
                volumes[index] if volumes else 1000,
            )
        )
    return create_dataframe(spark, rows, BAR_SCHEMA)


def write_tables(directory: Path, tables: dict[str, Sequence[tuple]]) -> str:
    """Write all raw tables as Parquet. Tables with no rows given are written empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def generate_random_bars(
    rng: random.Random, count: int, price: float = 100.0
) -> list[tuple]:
    """Generate OHLCV tuples from a random walk with occasional price and volume shocks."""
    bars = []
    for _ in range(count):
        is_shock = rng.random() < 0.03
        open_price = price * (1 + rng.gauss(0, 0.003))
        price *= 1 + rng.gauss(0, 0.012) + is_shock * rng.choice((-0.08, 0.09))
        high = max(open_price, price) * (1 + rng.random() / 100)
        low = min(open_price, price) * (1 - rng.random() / 100)
        volume = rng.randint(500, 1500) * (7 if is_shock else 1)
        bars.append(
            (*[round(value, 2) for value in (open_price, high, low, price)], volume)
        )
    return bars


def generate_dirty_market_data() -> dict[str, list[tuple]]:
    """Generate rows covering every data quality issue the raw tables are allowed to contain."""
    rng = random.Random(7)
    days = [date(2024, 2, 1) + timedelta(days=offset) for offset in range(425)]
    calendar = [(d, d.weekday() < 5 and d.day != 13, None) for d in days]
    sessions = [d for d, is_open, _ in calendar if is_open and d <= date(2025, 2, 28)]
    deliveries = _generate_dirty_deliveries(rng, sessions)
    companies = {
        "PLAIN.NS": 'Plain, "Quoted" & Co \\',
        "DIRTY.NS": "  Two\r\nLines\nÖ ヌ ",
        "A&B-C.NS.NS": "",
        "FLAT.QX": None,
        "ONE.NS": "Shared",
        "TWO.NS": "Shared",
        "BLANK.NS": "null",
        "\U0001d54a.NS": "Beyond the basic plane",
        "Ｓ.NS": "Full width",
        "ABSENT.NS": "Never delivered",
    }
    shocks = [(row[1], row[2]) for row in deliveries if row[1] and (row[7] or 0) > 3000]
    return {
        "daily_bars": deliveries,
        "intraday_bars": _generate_dirty_ticks(rng),
        "backup_bars": _generate_dirty_backup(rng, deliveries),
        "quote_files": _generate_dirty_downloads(rng, sessions),
        "watchlist": list(companies.items()),
        "share_splits": [
            (1, "PLAIN.NS", sessions[60], 2, 1),
            (2, "PLAIN.NS", date(2024, 9, 1), 1, 10),
            (3, "DIRTY.NS", sessions[90], 5, 1),
            (4, "DIRTY.NS", sessions[90], None, None),
            (5, "DIRTY.NS", None, 2, 1),
            (6, "FLAT.QX", sessions[10], 0, 1),
            (7, "FLAT.QX", sessions[20], 3, 2),
            (8, "ABSENT.NS", sessions[20], 3, 2),
        ],
        "known_shocks": [
            (n, *key, None) for n, key in enumerate([*shocks, ("PLAIN.NS", None)])
        ],
        "trading_calendar": calendar,
        "job_runs": [
            (
                3,
                evening_timestamp(date(2024, 1, 30), 5.9),
                "SUCCESS",
                10,
                1,
                None,
                "0 alerts sent",
            ),
            (
                4,
                evening_timestamp(date(2024, 1, 31), 5.9),
                "FAILED",
                0,
                0,
                1.0,
                "first\nerror",
            ),
            (
                7,
                evening_timestamp(date(2024, 3, 1)),
                "FAILED",
                0,
                0,
                1.0,
                "not the last error",
            ),
            (8, evening_timestamp(date(2024, 3, 1)), "success", 99, 0, 1.0, None),
            (
                9,
                evening_timestamp(date(2024, 4, 2)),
                "SUCCESS",
                None,
                2,
                3.0,
                "1 alerts sent",
            ),
            (
                11,
                evening_timestamp(date(2024, 4, 2), 1),
                "SUCCESS",
                30,
                2,
                5.0,
                "1 alerts sent",
            ),
        ],
    }


def _corrupt_bar(rng: random.Random, bar: tuple, probability: float) -> tuple:
    if rng.random() >= probability:
        return bar
    values, index = list(bar), rng.randrange(5)
    bad_prices = (None, math.nan, math.inf, 0.0, -values[index], values[index] * 10)
    values[index] = rng.choice((None, 0, -5, 2**40) if index == 4 else bad_prices)
    return tuple(values)


def _generate_dirty_deliveries(rng: random.Random, sessions: list[date]) -> list[tuple]:
    count = len(sessions)
    bars_by_symbol = {
        "PLAIN.NS": generate_random_bars(rng, count),
        "DIRTY.NS": [
            _corrupt_bar(rng, bar, 0.12) for bar in generate_random_bars(rng, count, 20)
        ],
        "A&B-C.NS.NS": generate_random_bars(rng, 150, 3000),
        "FLAT.QX": [(10.1, 10.1, 10.1, 10.1, 0)] * 130,
        "ONE.NS": generate_random_bars(rng, 1),
        "TWO.NS": generate_random_bars(rng, 2),
        "BLANK.NS": [(None,) * 5] * 30,
        "\U0001d54a.NS": generate_random_bars(rng, 70),
        "Ｓ.NS": generate_random_bars(rng, 70),
        "plain.ns": generate_random_bars(rng, 25),
        " PLAIN.NS": generate_random_bars(rng, 3),
        "": generate_random_bars(rng, 3),
        None: generate_random_bars(rng, 3),
    }
    rows = []
    for symbol, bars in bars_by_symbol.items():
        for session, bar in zip(sessions, bars):
            if len(bars) > 100 and rng.random() < 0.03:
                continue
            arrived_at = evening_timestamp(
                session, 24 * rng.choice([0] * 40 + [3, 200])
            )
            rows.append((symbol, session, *bar, arrived_at))
            if rng.random() < 0.05 and bar[3]:
                corrected_bar = (*bar[:3], rng.choice((bar[3], bar[1], None)), bar[4])
                corrected_at = rng.choice(
                    (arrived_at, evening_timestamp(date(2025, 2, 20)))
                )
                rows.append((symbol, session, *corrected_bar, corrected_at))
    for poll in range(90):
        partial_bar = (99.0, 103.0, 98.0, 100.0 + poll // 3 % 2, 5)
        rows.append(
            (
                "PLAIN.NS",
                sessions[5],
                *partial_bar,
                evening_timestamp(sessions[5], poll // 20 - 9),
            )
        )
    for edge_date in (None, date(2022, 12, 30), date(2024, 3, 2), date(2025, 12, 31)):
        rows.append(
            (
                "PLAIN.NS",
                edge_date,
                *generate_random_bars(rng, 1)[0],
                evening_timestamp(sessions[40]),
            )
        )
    return _add_ids_and_duplicates(rng, rows)


def _generate_dirty_ticks(rng: random.Random) -> list[tuple]:
    rows = []
    tick_specs = {
        "PLAIN.NS": (700, 300),
        "DIRTY.NS": (150, 9000),
        "ONE.NS": (1, 1),
        None: (3, 1),
    }
    for symbol, (count, max_gap_seconds) in tick_specs.items():
        event_time = datetime(2025, 2, 17, 22, tzinfo=UTC)
        for bar in generate_random_bars(rng, count):
            event_time += timedelta(seconds=rng.choice((0, 0.25, max_gap_seconds)))
            delay = timedelta(hours=rng.choice([0] * 20 + [70]))
            closed_at = None if rng.random() < 0.01 else event_time
            rows.append(
                (symbol, closed_at, *_corrupt_bar(rng, bar, 0.02), event_time + delay)
            )
    return _add_ids_and_duplicates(rng, rows)


def _add_ids_and_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_ids = [
        (row_id, *row) for row_id, row in enumerate(rng.sample(rows, len(rows)))
    ]
    rows_with_ids += rng.sample(rows_with_ids, 30) + [rows_with_ids[0]] * 20
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _generate_dirty_backup(rng: random.Random, deliveries: list[tuple]) -> list[tuple]:
    rows = []
    for _, symbol, session, *bar, _ in deliveries:
        if (
            session
            and date(2024, 3, 1) <= session <= date(2024, 4, 15)
            and rng.random() < 0.9
        ):
            bar[3] = rng.choice([bar[3]] * 6 + [None, math.nan, (bar[3] or 0) + 0.01])
            bar[4] = rng.choice([bar[4]] * 6 + [None, 1])
            rows.append((session.isoformat(), *bar, symbol, "Backup name"))
    for raw_date in (
        "2024-03-04",
        "2024-02-30",
        "2024-3-5",
        " 2024-03-06",
        "2024-03-07\n",
        "",
        None,
    ):
        rows.append((raw_date, *generate_random_bars(rng, 1)[0], "ABSENT.NS", None))
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_dirty_downloads(rng: random.Random, sessions: list[date]) -> list[tuple]:
    def generate_csv_lines(days: list[date]) -> list[str]:
        bars = zip(days, generate_random_bars(rng, len(days)))
        return [
            ",".join(map(str, [d, *bar[:4], bar[3] - 1, bar[4]])) for d, bar in bars
        ]

    dirty_lines = [
        HEADER,
        "",
        "2024-02-30,1,2,1,2,2,5",
        "2024-06-03,1,2,1,2,2,1,500",
        "2024-06-04,1e2,2,1,2,2,5",
        "2024-06-05,null,,1,-2,null,",
        "2024-06-06,1,2,1,2,2,9223372036854775808",
        "2024-06-07,1,2,1,2., 2,5",
        "2022-12-30,1,2,1,2,2,5",
        f"{sessions[3]},1,2,1,2,2,5",
        "2024-06-10,1,2",
    ]
    downloads = [
        (
            "PLAIN.NS",
            0,
            "\n".join([HEADER, *generate_csv_lines(sessions[:80]), *dirty_lines]),
        ),
        (
            "PLAIN.NS",
            5,
            "\r\n".join([HEADER, *generate_csv_lines(sessions[70:60:-1]), ""]),
        ),
        (
            "PLAIN.NS",
            5,
            "Volume,Note,Close,Low,High,Open,Date\n7,x,2,1,2,1," + str(sessions[65]),
        ),
        ("DIRTY.NS", 0, "\n".join([HEADER, *generate_csv_lines(sessions[:5])])),
        ("DIRTY.NS", 1, HEADER),
        ("FLAT.QX", 0, "<html>\nbusy\n</html>"),
        ("FLAT.QX", 1, None),
        ("ONE.NS", 0, ""),
        ("TWO.NS", 0, f"{HEADER},Close\n2024-06-03,1,2,1,2,2,5,2"),
        ("plain.ns", 0, "\n".join([HEADER, *generate_csv_lines(sessions[:3])])),
    ]
    return [
        (file_id, symbol, evening_timestamp(date(2025, 3, 1), hours), body)
        for file_id, (symbol, hours, body) in enumerate(downloads)
    ]
