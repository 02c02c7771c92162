from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from barscope.llm import queries
from barscope.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from barscope.storage import scratch
from tests.llm.corpora import (
    create_df,
    get_physical_plan,
    read_parquet_rows,
    with_conflicting_columns,
)

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped_targets
        )
        shares = {
            s: remaining_budget * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped_targets
        }
        newly_capped = {
            s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def assert_meets_targets(rows, weights):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(sizes, weights).items():
        source_rows, sampling_rate = rows_by_source[source], target / (
            sizes[source] or 1
        )
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_corpus_mix_meets_targets_without_udfs_or_rdds(
    spark, medium_tables, monkeypatch
):
    plans, original_write = [], scratch.write_parquet

    def record_plan_and_write(df, path):
        plans.append(get_physical_plan(df))
        original_write(df, path)

    monkeypatch.setattr(scratch, "write_parquet", record_plan_and_write)
    mix_df = queries.source_mix(spark, medium_tables)
    assert not any(
        operator in "".join([*plans, get_physical_plan(mix_df)])
        for operator in ("Python", "Arrow", "RDD")
    )

    docs = read_parquet_rows(medium_tables, "documents")
    rows = mix_df.collect()
    word_counts = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    assert {row.doc_id: row.size for row in rows} == word_counts
    sources = sorted({doc["source"] for doc in docs})
    assert_meets_targets(
        rows, {source: index % 3 + 1 for index, source in enumerate(sources)}
    )


def test_plan_redistributes_excess_and_is_independent_of_partitioning(
    spark, either_join
):
    rows = [(n, "w " * (n % 17), "hot") for n in range(300)]
    rows += [(400 + n, "w " * 31, "nearly full") for n in range(10)]
    rows += [
        (500, "w\x0bw w", "tiny"),
        (501, None, "blank"),
        (502, "", None),
        (503, "w", None),
    ]
    weights = {"hot": 1, "nearly full": 1, "tiny": 3, "blank": 2, None: 1}
    plan_rows = plan_mix(create_df(spark, rows, SOURCE_DOCS_SCHEMA), weights).collect()
    assert_meets_targets(plan_rows, weights)
    assert {row.copies for row in plan_rows if row.source == "nearly full"} == {3}

    repartitioned_plan_df = plan_mix(
        create_df(spark, rows[::-1], SOURCE_DOCS_SCHEMA).repartition(5), weights
    )
    assert sorted(repartitioned_plan_df.collect()) == sorted(plan_rows)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "é", "￿", "😀", None]
    docs = create_df(
        spark, [(0, "", source) for source in sources[::-1] * 2], SOURCE_DOCS_SCHEMA
    )
    assert dict(assign_round_robin_weights(docs, (1, 2, 3)).collect()) == dict(
        zip(sources, [1, 2, 3] * 2)
    )


def test_mix_resamples_full_rows_including_duplicates_and_null_ids(spark):
    long_text = "w " * 500_000
    rows = [
        *[(1, long_text, "a")] * 6,
        (None, long_text, "b"),
        (2, long_text, "unweighted"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, SOURCE_DOCS_SCHEMA))
    mix_df = mix_sources(docs, {"a": 5, "b": 3})
    assert mix_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mix_df.drop("text").collect()) == {
        1: 5,
        None: 3,
    }


def test_oversized_budget_caps_every_source_at_max_copies(spark):
    docs = create_df(spark, [(1, "a b", "x"), (2, "c", "y")], SOURCE_DOCS_SCHEMA)
    plan_df = plan_mix(docs, {"x": 1, "y": 1}, budget=10, max_copies=2)
    assert {(row.doc_id, row.taken) for row in plan_df.collect()} == {(1, 4), (2, 2)}


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, [], SOURCE_DOCS_SCHEMA)
    assert mix_sources(docs, assign_round_robin_weights(docs, (1, 2))).collect() == []
