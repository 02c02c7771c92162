"""Apply per-row decisions computed on a narrow projection back to the full-width rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.functions.numeric import quoted
from barscope.llm.groups import Groups

COPIES_PER_TASK_ROW = 1024


def row_key(docs: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and a hash of all columns.

    Unlike ``doc_id`` alone, the key is shared only by identical rows.
    """
    hash_inputs = []
    for name, dtype in docs.dtypes:
        column = F.col(quoted(name))
        hashable = (
            F.to_json(column) if "map<" in dtype or "variant" in dtype else column
        )
        hash_inputs += [column.isNull(), hashable]
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(*hash_inputs).alias("digest")).alias("row_key")


def repeat_rows(
    docs: DataFrame, decisions: DataFrame, num_copies: Column, most_change: bool = False
) -> DataFrame:
    """Replicate each row of ``docs`` ``num_copies`` times, preserving all columns.

    ``num_copies`` is evaluated on ``decisions``, which has one row per row of ``docs``, keyed by
    ``row_key``. Only decisions that change the row count or apply to duplicate rows are joined.
    Set ``most_change`` when these are about as numerous as the documents, to disable broadcasting.
    Identical rows are indistinguishable, so their copies are split evenly among them and the
    remainder is appended afterwards.
    """
    changes = Groups(
        decisions.groupBy(F.col("row_key").alias("key"))
        .agg(
            F.count("*").alias("members"),
            F.sum(num_copies.cast("long")).alias("copies"),
        )
        .filter("copies != members OR members > 1")
        .selectExpr(
            "key", "members", "copies div members AS each", "copies % members AS rest"
        ),
        rest=F.sum("rest"),
    )
    keyed_docs = docs.select(row_key(docs), F.struct("*").alias("row"))
    joined = changes.attach_to(keyed_docs, "row_key", shuffle=most_change)
    replicated = _replicate_rows(joined, F.coalesce("group.each", F.lit(1)))
    if not changes.totals["rest"]:
        return replicated

    remainder = F.col("group.rest")
    chunk_starts = F.explode(
        F.sequence(F.lit(0), remainder - 1, F.lit(COPIES_PER_TASK_ROW))
    ).alias("start")
    remainder_chunks = (
        joined.filter(remainder > 0)
        .dropDuplicates(["row_key"])
        .select("*", chunk_starts)
    )
    chunk_size = F.least(remainder - F.col("start"), F.lit(COPIES_PER_TASK_ROW))
    return replicated.union(
        _replicate_rows(remainder_chunks.repartition("row_key", "start"), chunk_size)
    )


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    copies = F.explode(F.array_repeat(F.lit(0), num_copies.cast("int")))
    return df.select("row", copies).select("row.*")
