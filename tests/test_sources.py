"""Tests for reading raw tables and CSV downloads. The malformed downloads are synthetic."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from barscope.sources.downloads import parse_downloads, read_download_folder
from barscope.sources.tables import SCHEMAS, MissingColumnsError, read_table
from tests.comparing import column
from tests.markets import (
    FIRST_DAY,
    HEADER,
    create_arrow_table,
    evening_timestamp,
    create_dataframe,
)


def parse_quote_bodies(spark, *bodies):
    rows = [
        (file_id, "AAA", evening_timestamp(FIRST_DAY), body)
        for file_id, body in enumerate(bodies)
    ]
    return parse_downloads(create_dataframe(spark, rows, SCHEMAS["quote_files"]))


def test_read_table_raises_on_missing_table_or_column(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "watchlist")
    pq.write_table(
        create_arrow_table([("AAA",)], "symbol string"), tmp_path / "watchlist.parquet"
    )
    with pytest.raises(MissingColumnsError, match="company"):
        read_table(spark, str(tmp_path), "watchlist")


def test_columns_are_matched_by_header_name(spark):
    header = "Volume,Note,Close,Low,High,Open,Date"
    body = f"{header}\r\n\r\n9007199254740993,x,4,3,2.5,-1,2024-02-29\r\n"
    (row,) = parse_quote_bodies(spark, body).collect()
    assert (row.line_no, row.status, row.date) == (3, "ok", date(2024, 2, 29))
    assert (row.open, row.high, row.low, row.close) == (-1, 2.5, 3, 4)
    assert (row.volume, row.adj_close) == (9007199254740993, None)


def test_lines_are_validated_independently(spark):
    reasons = {
        "2024-01-02,null,,1,1,null,": None,
        "2024-01-02,1,1,1,1,1,-9223372036854775808": None,
        "2024-01-02,1,1,1,1,1,9223372036854775808": "unreadable number",
        "2024-01-02,1,1,1,1,1,5.0": "unreadable number",
        "2024-01-02,1e3,1,1,1,1,5": "unreadable number",
        "2024-01-02,1,1,1,NaN,1,5": "unreadable number",
        "2024-01-02,1,1,1,1,.5,5": "unreadable number",
        "2024-01-02, 1,1,1,1,1,5": "unreadable number",
        "2024-01-02,1,1,1,१,1,5": "unreadable number",
        "2023-02-29,1,1,1,1,1,5": "unreadable date",
        "2024-1-2,1,1,1,1,1,5": "unreadable date",
        HEADER: "unreadable date",
        "2024-01-02,1,1,1,1,1,1,500": "wrong number of fields",
        " ": "wrong number of fields",
    }
    rows = sorted(parse_quote_bodies(spark, "\n".join([HEADER, *reasons])).collect())
    assert [row.reason for row in rows] == list(reasons.values())
    assert [row.text for row in rows] == [
        line if reason else None for line, reason in reasons.items()
    ]
    assert {(row.status, row.date, row.low) for row in rows[2:]} == {
        ("bad_line", None, None)
    }


def test_malformed_file_yields_one_row_and_header_only_file_yields_none(spark):
    bodies = [None, "", "<html>\nbusy", f"{HEADER},Low\n1", HEADER.lower(), HEADER]
    parsed_df = parse_quote_bodies(spark, *bodies)
    assert column(parsed_df, "text", "file_id") == bodies[:-1]
    assert {(row.line_no, row.status) for row in parsed_df.collect()} == {
        (1, "bad_file")
    }


def test_symbol_is_derived_from_file_name(spark, tmp_path):
    (tmp_path / "monday").mkdir()
    names = ["A&B C+.NS.csv", "monday/A&B C+.NS.csv", "^IDX.csv", "notes.txt"]
    for name in names:
        (tmp_path / name).write_text(f"{HEADER}\n2024-01-02,1,2,1,2,2,5\n")
    parsed_df = parse_downloads(read_download_folder(spark, str(tmp_path))).filter(
        "status = 'ok'"
    )
    assert column(parsed_df, "symbol", "symbol") == ["A&B C+.NS", "A&B C+.NS", "^IDX"]
    assert parsed_df.select("file_id").distinct().count() == 3


def test_blank_and_zero_byte_files_are_reported_as_bad_files(spark, tmp_path):
    (tmp_path / "BLANK.csv").write_text("\n")
    (tmp_path / "monday").mkdir()
    for name in ("ZERO.csv", "monday/A&B C.csv", "notes.txt", ".hidden.csv"):
        (tmp_path / name).touch()
    parsed_df = parse_downloads(read_download_folder(spark, str(tmp_path)))
    actual = (
        parsed_df.dropna(subset=["fetched_at"])
        .select("symbol", "line_no", "status")
        .collect()
    )
    assert sorted(actual) == [
        (symbol, 1, "bad_file") for symbol in ("A&B C", "BLANK", "ZERO")
    ]
