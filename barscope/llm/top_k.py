"""Exact top-k inner product search using norm ordering, SVD rotation and Cauchy-Schwarz bounds.

Based on Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017).
Candidates are sorted by descending norm and split into shards. Searching the first shard gives each
query a score threshold, which prunes shards whose norms are too small to reach it. Within a shard,
a rotation concentrates most of each inner product in the leading dimensions and the residual is
bounded, so few products are computed in full. Those use integer arithmetic, and bounds are never
used to break ties.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barscope.operators.ordering import with_position
from barscope.storage.scratch import materialize, materialize_with_metrics

SHARD_ROWS = 16_384
QUERY_BLOCK_ROWS = 16_384

# Fraction of the sum of squared singular values covered by the partial inner products.
SVD_ENERGY_FRACTION = 0.85

# Bounds are padded by this fraction of the product of the norms, well above any rounding error.
TOLERANCE = 1e-9

# Batch sizes that limit how many query-candidate bounds a task holds in memory.
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 512, 2048

# Inner products of vectors below this norm fit in a signed 64-bit integer.
MAX_NORM = math.sqrt(2.0**63) * (1 - TOLERANCE)


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is null, non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are dropped. Ties are
    broken by the smaller id, and ``skip_own`` excludes candidates with the query's id. Shorter
    vectors are zero-padded. Duplicate rows are treated as separate queries and candidates. A row is
    skipped if its id, vector or any component is null, or if its norm is large enough (3e9) for
    scores to overflow. If either input is empty, the result is empty.

    Each task cogroups one candidate shard with one query block, so neither input is broadcast.
    """
    if min(k, shard_rows, query_block_rows) < 1:
        raise ValueError("k and the block sizes must be positive")
    sorted_by_norm = with_position(
        _filter_valid_vectors(candidates), [F.desc("length"), "vec_id"], start=0
    )
    sharded = sorted_by_norm.withColumn("shard", F.expr(f"position div {shard_rows}"))
    shard_norms, shard_metrics = materialize_with_metrics(
        sharded.groupBy("shard").agg(F.max("length").alias("longest")),
        last=F.max("shard"),
    )
    indexed_queries = _filter_valid_vectors(queries).withColumn(
        "query", F.monotonically_increasing_id()
    )
    indexed_queries, query_metrics = materialize_with_metrics(
        indexed_queries, queries=F.count("*")
    )
    num_blocks = max(1, math.ceil(query_metrics["queries"] / query_block_rows))
    query_blocks = indexed_queries.withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(num_blocks))
    )

    def search_shards(probes: DataFrame) -> DataFrame:
        tiles = probes.select("shard", "block").distinct().toDF("shard", "asked_by")
        tile_candidates = sharded.join(tiles, "shard").selectExpr(
            "shard AS offered_in", "asked_by", "vec_id AS id", "vector AS candidate"
        )
        return (
            probes.select("shard", "block", "query", "vec_id", "vector", "floor")
            .groupBy("shard", "block")
            .cogroup(tile_candidates.groupBy("offered_in", "asked_by"))
            .applyInArrow(
                lambda left, right: _search_shard(left, right, k, skip_own),
                "query long, query_id long, vec_id long, score long",
            )
        )

    initial_probes = query_blocks.withColumns(
        {"shard": F.lit(0).cast("long"), "floor": F.lit(-math.inf)}
    )
    hits = materialize(
        search_shards(initial_probes.filter(F.lit(shard_metrics["last"] is not None)))
    )
    if shard_metrics["last"]:
        threshold = F.when(F.count("*") == k, F.min("score").cast("double")).alias(
            "floor"
        )
        remaining_shards = F.sequence(
            F.lit(1).cast("long"), F.lit(shard_metrics["last"])
        )
        probes = (
            query_blocks.join(hits.groupBy("query").agg(threshold), "query", "left")
            .fillna(-math.inf, ["floor"])
            .withColumn("shard", F.explode(remaining_shards))
            .join(shard_norms, "shard")
            .filter(
                F.col("length") * F.col("longest") * (1 + TOLERANCE) >= F.col("floor")
            )
        )
        hits = hits.union(search_shards(probes))

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    with_norm = typed.withColumn("length", F.sqrt(squared_norm))
    return with_norm.filter(F.col("vec_id").isNotNull() & (F.col("length") < MAX_NORM))


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    query_matrix, candidate_matrix = _to_padded_matrices(
        queries["vector"], shard["candidate"]
    )
    index = ShardIndex(candidate_matrix, shard["id"].to_numpy())
    query_ids = queries["vec_id"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    hits = []
    for start in range(0, len(query_matrix), QUERIES_AT_ONCE):
        batch = slice(start, start + QUERIES_AT_ONCE)
        excluded_ids = query_ids[batch] if skip_own else None
        rows, ids, scores = index.search(
            query_matrix[batch], k, thresholds[batch], excluded_ids
        )
        hits.append(np.stack([rows + start, ids, scores]))
    rows, ids, scores = np.hstack(hits)
    query_keys = queries["query"].to_numpy()[rows]
    return pa.table(
        {
            "query": query_keys,
            "query_id": query_ids[rows],
            "vec_id": ids,
            "score": scores,
        }
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each list column to a matrix with one row per list, zero-padded to a common width."""
    list_arrays = [column.combine_chunks() for column in columns]
    lengths = [values.value_lengths().to_numpy() for values in list_arrays]
    width = max(sizes.max(initial=1) for sizes in lengths)
    matrices = [np.zeros((len(values), width), np.int64) for values in list_arrays]
    for matrix, values, sizes in zip(matrices, list_arrays, lengths):
        matrix[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
    return matrices


class ShardIndex:
    """An index of integer vectors sorted by descending norm, with their top singular vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self._vectors = vectors[order]
        self._ids = ids[order]
        self._lengths = norms[order]
        _, singular_values, basis = np.linalg.svd(
            np.linalg.qr(vectors, "r"), full_matrices=False
        )
        energy = np.cumsum(singular_values**2)
        self._head = basis[
            : np.searchsorted(energy, SVD_ENERGY_FRACTION * energy[-1]) + 1
        ]
        self._outlines = self._outline(self._vectors)
        self.full_products = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Find each query's top ``k`` candidates that score at or above its threshold.

        Returns an array with three rows: query index, candidate id and score.
        """
        thresholds = thresholds.copy()
        projections = self._outline(queries)
        norm_bounds = np.linalg.norm(queries, axis=1) * (1 + TOLERANCE)
        top_hits = np.empty((3, 0), np.int64)
        start = 0
        batch_size = min(2 * k, CANDIDATES_AT_ONCE)
        while start < len(self._ids):
            active = np.flatnonzero(norm_bounds * self._lengths[start] >= thresholds)
            if not len(active):
                break
            upper_bounds = (
                projections[active] @ self._outlines[start : start + batch_size].T
            )
            rows, columns = np.nonzero(upper_bounds >= thresholds[active, None])
            rows, columns = active[rows], columns + start
            hits = np.stack(
                [rows, self._ids[columns], self._products(queries, rows, columns)]
            )
            is_eligible = hits[2] >= thresholds[rows]
            if excluded_ids is not None:
                is_eligible &= hits[1] != excluded_ids[rows]

            top_hits = np.hstack([top_hits, hits[:, is_eligible]])
            top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
            ranks = np.arange(top_hits.shape[1]) - np.searchsorted(
                top_hits[0], top_hits[0]
            )
            thresholds[top_hits[0, ranks == k - 1]] = top_hits[2, ranks == k - 1]
            top_hits = top_hits[:, ranks < k]
            start = start + batch_size
            batch_size = min(2 * batch_size, CANDIDATES_AT_ONCE)
        return top_hits

    def _outline(self, vectors: np.ndarray) -> np.ndarray:
        """Project onto the top singular vectors, appending the residual norm and a tolerance term.

        The dot product of two such rows is an upper bound on the original vectors' inner product.
        """
        projected = vectors @ self._head.T
        residual_norms = np.linalg.norm(vectors - projected @ self._head, axis=1)
        return np.column_stack(
            [
                projected,
                residual_norms,
                math.sqrt(TOLERANCE) * np.linalg.norm(vectors, axis=1),
            ]
        )

    def _products(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        self.full_products += len(rows)
        products = np.empty(len(rows), np.int64)
        batch_size = max(1, (1 << 19) // queries.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            products[batch] = np.vecdot(
                queries[rows[batch]], self._vectors[columns[batch]]
            )
        return products
