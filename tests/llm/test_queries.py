"""Run every query on empty tables and on tables with null, empty and duplicate rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from barscope.llm import queries
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    get_physical_plan,
    table,
)

# Each table has a duplicate row, an all-null row and a row with empty values.
EDGE_CASE_TABLES = {
    "documents": (
        DOCUMENTS_SCHEMA,
        (1, "some words", "en", "a", 10),
        (2, "", "", "", 0),
    ),
    "labels": ("doc_id long, toxic int", (1, 1), (2, None)),
    "pages": (PAGES_SCHEMA, (1, "http://a.net/es/", "x" * 1000), (2, "", "")),
    "embeddings": ("vec_id long, embedding array<float>", (0, [0.5, 1.0]), (50, [])),
}

QUERIES = [
    queries.source_mix,
    queries.predicted_languages,
    queries.url_verdicts,
    queries.stated_licenses,
    queries.exact_copies,
    queries.token_digests,
    queries.archived_pages,
    queries.near_copies,
    queries.nearest_vectors,
    queries.toxicity_scores,
]


@pytest.fixture(scope="module", params=[0, 4], ids=["empty", "odd"])
def size(request) -> int:
    return request.param


@pytest.fixture(scope="module")
def folder(size, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, duplicate_row, blank_row) in EDGE_CASE_TABLES.items():
        arrow_table = table([duplicate_row, duplicate_row, (), blank_row], schema)
        for extra_column in (*CONFLICTING_COLUMN_NAMES, "held_out", "vector"):
            arrow_table = arrow_table.append_column(
                extra_column, [["mine"] * len(arrow_table)]
            )
        pq.write_table(arrow_table[:size], corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_preserves_row_count_without_cross_join(spark, folder, size, query):
    result = query(spark, folder)
    assert len(result.collect()) == size
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Cartesian", "NestedLoop")
    )
