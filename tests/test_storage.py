"""Tests for versioned tables, CSV sheets and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barscope.storage import table as table_module
from barscope.storage.scratch import materialize, get_shared_folder
from barscope.storage.sheets import read_sheet, write_sheet
from barscope.storage.table import MissingTableError
from barscope.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.markets import create_dataframe

SCHEMA = "name string, price double"


@pytest.fixture
def prices(warehouse):
    return warehouse.table("prices", ["name"])


def rows(spark, **values):
    return create_dataframe(spark, list(values.items()), SCHEMA)


def read_as_dict(table) -> dict:
    return dict(table.read().collect())


def test_reading_missing_table_raises_unless_schema_is_declared(warehouse, prices):
    assert warehouse.table("other", ["name"], schema=SCHEMA).read().columns == [
        "name",
        "price",
    ]
    with pytest.raises(MissingTableError):
        prices.read()


def test_replace_overwrites_all_rows_and_preserves_reader_snapshots(spark, prices):
    assert prices.replace(rows(spark, a=1, b=2)) == 2
    snapshot_df = prices.read()
    prices.replace(prices.read().filter("name = 'b'"))
    assert read_as_dict(prices) == {"b": 2}
    assert prices.replace(rows(spark)) == 0 and read_as_dict(prices) == {}
    assert snapshot_df.count() == 2


def test_failed_write_leaves_table_unchanged(spark, prices):
    prices.replace(rows(spark, a=1))
    price = F.when(F.col("id") < 90, 1.0).otherwise(F.raise_error("made to fail"))
    failing_df = spark.range(100).select(
        F.expr("string(id) AS name"), price.alias("price")
    )
    with pytest.raises(Exception, match="made to fail"):
        prices.replace(failing_df)
    assert read_as_dict(prices) == {"a": 1}
    prices.merge(rows(spark, b=2))
    assert read_as_dict(prices) == {"a": 1, "b": 2}


def test_read_ignores_uncommitted_files(spark, prices):
    prices.replace(rows(spark, a=1))
    rows(spark, a=9).write.parquet(prices.folder.next_version())
    assert read_as_dict(prices) == {"a": 1}


def test_merge_keeps_highest_precedence_row_regardless_of_order(spark, warehouse):
    highs = warehouse.table("highs", ["name"], precedence=["price"])
    highs.merge(rows(spark, a=5, b=1).union(rows(spark, a=4)))
    highs.merge(rows(spark, a=3, b=2))
    assert read_as_dict(highs) == {"a": 5, "b": 2}


def test_sync_writes_only_changed_rows_within_scope(spark, prices):
    def filter_to_scope(target_df):
        return target_df.filter("name <> 'elsewhere'")

    prices.replace(rows(spark, same=None, moved=1, blanked=1, gone=1, elsewhere=1))
    source_df = rows(spark, same=None, moved=2, blanked=None, new=3)
    assert {
        row.name: row.action
        for row in prices.sync(source_df, filter_to_scope).collect()
    } == {
        "moved": "updated",
        "blanked": "updated",
        "gone": "deleted",
        "new": "inserted",
    }
    assert read_as_dict(prices) == {**dict(source_df.collect()), "elsewhere": 1}
    assert prices.sync(source_df, filter_to_scope).count() == 0
    noisy_df = source_df.withColumn("price", F.col("price") + 1e-12)
    assert prices.sync(noisy_df, filter_to_scope, tolerance=1e-9).count() == 0


def test_versions_are_compacted_when_limit_is_exceeded(
    spark, warehouse, prices, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LIVE_VERSIONS", 2)
    prices.merge(rows(spark, a=1, b=1))
    prices.sync(rows(spark, a=2), lambda target_df: target_df)
    prices.merge(rows(spark, c=3))
    assert len(prices.folder.live_versions()) == 1
    assert read_as_dict(warehouse.table("prices", ["name"])) == {"a": 2, "c": 3}
    assert [Path(path).is_dir() for path in warehouse.superseded_versions()] == [
        True
    ] * 3


def test_compaction_skips_large_version_and_preserves_deletes(
    spark, prices, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LIVE_VERSIONS", 2)
    base_prices = {f"n{i}": i**0.5 for i in range(5000)}
    prices.replace(rows(spark, gone=1, **base_prices))
    large_version = prices.folder.current_version()
    prices.sync(rows(spark), lambda target_df: target_df.filter("name = 'gone'"))
    prices.merge(rows(spark, new=3))
    assert prices.folder.live_versions()[:-1] == [large_version]
    assert len(prices.folder.superseded_versions()) == 2
    assert read_as_dict(prices) == {**base_prices, "new": 3}


def test_tables_are_compressed_with_zstandard(spark, prices):
    prices.replace(rows(spark, a=1).coalesce(1))
    (path,) = Path(prices.folder.path).rglob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(1).compression == "ZSTD"


def test_table_supports_external_location(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "root"), {"prices": str(tmp_path / "a b")}
    )
    warehouse.table("prices", ["name"]).replace(rows(spark, a=1))
    assert read_as_dict(warehouse.table("prices", ["name"])) == {"a": 1}
    assert [path.name for path in tmp_path.iterdir()] == ["a b"]


def test_sheet_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    # Synthetic company names that exercise CSV writer edge cases.
    texts = [
        "",
        None,
        " a ",
        "a,b",
        '"',
        '""',
        'a "b"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
    ]
    texts += ["#a", "null", "\\N", "\t", "ज़ो ヌ \U0001d54a", "x" * 5000]
    numbers = [None, 0.1 + 0.2, -1e-300, 1.2345678901234567e19] * 5
    input_df = create_dataframe(
        spark, list(zip(texts, numbers, texts)), "a string, x double, b string"
    )
    write_sheet(input_df, str(tmp_path / "sheet"))
    assert_same_rows(
        read_sheet(spark, str(tmp_path / "sheet"), input_df.schema), input_df, 0
    )


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
