"""Tests for the shared operator helpers: chunking, group joins, row repetition and components."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barscope.llm import components, groups
from barscope.llm.blocks import iter_text_chunks
from barscope.llm.components import connected_components, label_components
from barscope.llm.groups import Groups, with_running_total
from barscope.llm.rows import repeat_rows, row_key
from tests.llm.corpora import (
    create_df,
    compute_reference_components,
    get_physical_plan,
    with_conflicting_columns,
)


@given(st.text("ab \n").map(str.encode), st.integers(1, 5))
def test_chunks_cover_text_without_splitting_words(text, chunk_size):
    chunks = list(iter_text_chunks(text, chunk_size))
    assert b"".join(chunks) == text
    assert [word for chunk in chunks for word in chunk.split()] == text.split()


def test_attach_to_adds_matching_group_or_null(spark, either_join):
    keys = ["hot"] * 60 + ["a", "b", "b", "c", "unknown", None]
    group_sizes = Counter(key for key in keys if key not in ("unknown", None))
    group_lookup = Groups(
        create_df(spark, group_sizes.items(), "key string, members long")
    )
    joined_rows = group_lookup.attach_to(
        create_df(spark, enumerate(keys)), "text"
    ).collect()
    assert len(joined_rows) == len(keys)
    assert all(
        (row.group and row.group.members) == group_sizes.get(row.text)
        for row in joined_rows
    )


def test_hot_and_null_keys_do_not_skew_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_GROUPS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 10)
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS name"
    df = session.range(0, 9000, numPartitions=50).selectExpr(key_expr)
    group_lookup = Groups(df.dropna().groupBy("name").count().toDF("key", "members"))
    joined_rows = (
        group_lookup.attach_to(df, "name")
        .select(F.spark_partition_id(), "group")
        .collect()
    )
    assert max(Counter(row[0] for row in joined_rows).values()) < 2000


def test_groups_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = ["short", "long" * 500]
    group_lookup = Groups(
        create_df(session, [(key, 1) for key in keys], "key string, members long")
    )
    joined_df = group_lookup.attach_to(create_df(session, enumerate(keys)), "text")
    assert (
        "SortMergeJoin" in get_physical_plan(joined_df)
        and joined_df.filter("group.members = 1").count() == 2
    )


def test_running_totals_follow_sort_order_within_each_group(spark, either_join):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(doc_id, None if doc_id % 7 else "rare") for doc_id in range(200)]
    totals_df = with_running_total(
        create_df(session, rows), "doc_id", "text", [F.desc("doc_id")]
    )
    expected = {
        n: sum(m for m, other_key in rows if other_key == key and m >= n)
        for n, key in rows
    }
    assert {row.doc_id: row.running_total for row in totals_df.collect()} == expected


def test_repeat_rows_sums_copy_counts_of_duplicate_rows(spark, either_join):
    rows = [(1, "a"), (1, "b"), (None, "c"), (2, None), *[(3, "same")] * 3000]
    docs = with_conflicting_columns(create_df(spark, rows)).coalesce(1)
    copies = F.expr(
        "CASE text WHEN 'a' THEN 0 WHEN 'b' THEN 3 "
        "WHEN 'same' THEN if(monotonically_increasing_id() < 2500, 2, 1) ELSE 1 END"
    )
    repeated_df = repeat_rows(
        docs, docs.select(row_key(docs), copies.alias("n")), F.col("n")
    )
    assert repeated_df.dtypes == docs.dtypes
    row_counts = Counter(map(tuple, repeated_df.select("doc_id", "text").collect()))
    assert row_counts == {(1, "b"): 3, (None, "c"): 1, (2, None): 1, (3, "same"): 5500}


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_label_components_assigns_smallest_reachable_node(edges):
    labels = label_components(20, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(labels)) == compute_reference_components(range(20), edges)


@pytest.mark.parametrize("name_of", [int, str])
def test_connected_components_of_path_star_and_random_graphs(
    spark, monkeypatch, name_of
):
    # Limit local contraction to a few edges at a time so the star steps do most of the work.
    monkeypatch.setattr(components, "CONTRACTION_BYTES", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(rng.sample(range(-20, 20), 40)),
        *((500, leaf) for leaf in range(400, 450)),
        *((rng.randrange(100, 160), rng.randrange(160, 200)) for _ in range(50)),
    ]
    edges = [(name_of(a), name_of(b)) for a, b in edges]
    ignored_edges = [(name_of(900), name_of(900)), (name_of(901), None)]
    node_type = "long" if name_of is int else "string"
    components_df = connected_components(
        create_df(session, edges * 2 + ignored_edges, f"a {node_type}, b {node_type}")
    )
    assert dict(components_df.collect()) == compute_reference_components(
        set(itertools.chain(*edges)), edges
    )
