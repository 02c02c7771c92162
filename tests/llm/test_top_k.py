from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barscope.llm import queries, sql
from barscope.llm.top_k import ShardIndex, quantize, top_inner_products
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import create_df, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def compute_reference_top_k(query_rows, candidate_rows, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(math.prod, zip(query, v))), n)
            for n, v in candidate_rows
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=40),
    st.sampled_from([1, 10**9 // 3]),
    st.integers(1, 4),
)
def test_pruning_preserves_top_k_results_and_ties(points, scale, k):
    vectors = np.array(points) * [scale, scale, 1]
    ids = np.arange(len(points))
    hits = ShardIndex(vectors, ids).search(vectors, k, np.full(len(ids), -np.inf), ids)
    rows = list(enumerate(vectors.tolist()))
    assert hits.T.tolist() == [
        [query_id, n, score]
        for query_id, _, n, score in compute_reference_top_k(rows, rows, k)
    ]


def test_pruning_skips_most_full_inner_products():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(5000, 32)) * 1000 * 0.9 ** np.arange(32)).astype(
        np.int64
    )
    index = ShardIndex(vectors, np.arange(5000))
    _, _, scores = index.search(vectors[:100], 5, np.full(100, -np.inf))
    assert (
        scores.tolist()
        == (-np.sort(-vectors[:100] @ vectors.T)[:, :5]).ravel().tolist()
    )
    assert index.full_products < 0.05 * 100 * 5000


def test_nearest_vectors_match_reference_sql(spark, medium_tables):
    expected = run_sql(medium_tables, sql.NEAREST_VECTORS_SQL)
    assert_same_rows(queries.nearest_vectors(spark, medium_tables), expected)


@pytest.mark.parametrize("shard_rows", [3, 50])
def test_results_are_independent_of_sharding_and_blocking(spark, shard_rows):
    rng = np.random.default_rng(2)
    vectors = (
        (rng.normal(size=(200, 6)) * rng.lognormal(3, 1, (200, 1))).astype(int).tolist()
    )
    rows = list(enumerate([*vectors, *[[90] * 6] * 100, [0] * 6]))
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    top_k_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, True, shard_rows, 8
    )
    assert sorted(top_k_df.collect()) == compute_reference_top_k(rows[::10], rows, 5)


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [1, 1, 5]),
        (4, [1, 1, 5]),
        (5, [1] * 20_000),
    ]
    vectors_df = create_df(
        spark,
        [*valid_rows, (6, None), (7, [1, None]), (None, [1]), (8, [2**40])],
        VECTORS_SCHEMA,
    )
    assert sorted(
        top_inner_products(vectors_df, vectors_df, 9).collect()
    ) == compute_reference_top_k(valid_rows, valid_rows, 9)


def test_query_matches_same_id_when_skip_own_is_false(spark):
    vectors_df = create_df(spark, [(1, [3])], VECTORS_SCHEMA)
    assert top_inner_products(vectors_df, vectors_df, 2, skip_own=False).collect() == [
        (1, 1, 1, 9)
    ]


def test_quantize_floors_values_and_maps_invalid_ones_to_null(spark):
    values = [0.5, -0.001, math.nan, math.inf, None, 1e38]
    (row,) = (
        create_df(spark, [(values,)], "x array<float>")
        .select(quantize("x", 256))
        .collect()
    )
    assert row[0] == [128, -1, None, None, None, None]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert top_inner_products(vectors_df, empty_df, 5).collect() == []
    assert top_inner_products(empty_df, vectors_df, 5).collect() == []
