"""Test operators that write files or number rows under task failures and executor loss."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barscope.llm import capture_index, warc
from barscope.llm.exact_dedup import drop_exact_copies
from barscope.llm.mixing import mix_sources
from barscope.llm.simhash import drop_near_copies
from barscope.storage import scratch
from tests.llm.corpora import DOCUMENTS_SCHEMA, PAGES_SCHEMA, create_df, generate_text


@pytest.fixture(autouse=True)
def executors_lost_after_every_step(spark, monkeypatch):
    """Simulate executor loss: drop all shuffle output and cached data after each scratch write."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = scratch.write_parquet

    def write_and_simulate_executor_loss(df, path):
        original_write(df, path)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd in spark._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    monkeypatch.setattr(scratch, "write_parquet", write_and_simulate_executor_loss)


def fail_first_attempt(func):
    """Wrap a generator function so each task's first attempt fails after yielding all output."""

    def wrapper(*args):
        yield from func(*args)
        if not TaskContext.get().attemptNumber():
            raise OSError("this failure is made up for the test")

    return wrapper


def with_flaky_tasks(df: DataFrame) -> DataFrame:
    """Return the same rows from tasks that fail once and vary the row order on each attempt."""

    def rotate_rows(batches):
        for batch in batches:
            start = TaskContext.get().taskAttemptId() % len(batch)
            yield batch.take([*range(start, len(batch)), *range(start)])

    return df.mapInArrow(fail_first_attempt(rotate_rows), df.schema)


def test_deduplication_keeps_first_row_per_group(spark):
    rows = [(n, generate_text(n % 10, 50)) for n in range(40)]
    for deduplicate in (drop_exact_copies, drop_near_copies):
        assert (
            sorted(
                deduplicate(
                    with_flaky_tasks(create_df(spark, rows + rows[:5]))
                ).collect()
            )
            == rows[:10]
        )


def test_source_mix_matches_target_weights(spark):
    rows = [(n, generate_text(n, 10), None, "ab"[n % 2], None) for n in range(40)]
    mixed_rows = mix_sources(
        with_flaky_tasks(create_df(spark, rows, DOCUMENTS_SCHEMA)), {"a": 3, "b": 1}
    ).collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 30, "b": 10}
    assert len({row.doc_id for row in mixed_rows}) == 30


def test_archive_returns_each_page_once_despite_orphaned_files(
    spark, tmp_path, monkeypatch
):
    for module in (warc, capture_index):
        monkeypatch.setattr(module, "batches_of", fail_first_attempt(module.batches_of))
    pages = [(n, f"http://a.org/{n}", generate_text(n % 10, 300)) for n in range(40)]
    now = dt.datetime.now(dt.UTC)
    rows = (
        warc.write_archive(create_df(spark, pages, PAGES_SCHEMA), str(tmp_path), now)
        .pages()
        .collect()
    )
    assert sorted((row.page_id, row.url, row.payload.decode()) for row in rows) == pages
    assert len(list(tmp_path.glob("records/*"))) == 4
