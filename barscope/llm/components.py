"""Distributed connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges are contracted
within each partition before every step, which eliminates most iterations.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.llm.blocks import batch_by_size
from barscope.llm.groups import Groups
from barscope.storage.scratch import materialize

# Batch size in bytes for local edge contraction.
CONTRACTION_BYTES = 8 << 20


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, the smallest node reachable from it.

    ``input_edges`` has numeric or string columns ``a`` and ``b`` and is treated as undirected.
    Duplicate edges, null endpoints and self-loops are ignored. Edges are materialized after each
    step, and the edge count never grows.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    for step in itertools.cycle((_large_star, _small_star)):
        edges = materialize(edges.distinct().mapInArrow(_contract_edges, edges.schema))
        # Convergence check: in a star forest, a node with a smaller neighbour has no others.
        nodes = Groups(
            _neighbour_stats(edges),
            loose=F.expr("count_if(least < key AND least != most)"),
        )
        if not nodes.totals["loose"]:
            return nodes.table.selectExpr(
                "key AS node", "least(key, least) AS component"
            )
        edges = step(edges, nodes)


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node below ``size`` with the smallest node reachable via edges ``(a[i], b[i])``."""
    labels = np.arange(size)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in batch_by_size(batches, lambda batch: batch.nbytes, CONTRACTION_BYTES):
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("high", "low") for batch in block]
        )
        nodes = endpoints.unique().sort()
        labels = label_components(
            len(nodes), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        )
        leaves = np.flatnonzero(labels != np.arange(len(nodes)))
        yield pa.record_batch(
            {"high": nodes.take(leaves), "low": nodes.take(labels[leaves])}
        )


def _neighbour_stats(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.selectExpr("stack(2, high, low, low, high) AS (key, other)")
    return symmetric_edges.groupBy("key").agg(
        F.count("*").alias("members"),
        F.min("other").alias("least"),
        F.max("other").alias("most"),
    )


def _large_star(edges: DataFrame, nodes: Groups) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return nodes.attach_to(edges, "low").selectExpr(
        "high", "least(low, group.least) AS low"
    )


def _small_star(edges: DataFrame, nodes: Groups) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    return nodes.attach_to(edges, "high").selectExpr(
        "if(low = group.least, high, low) AS high", "group.least AS low"
    )
