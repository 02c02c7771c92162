"""Resample corpus sources to target weights using systematic sampling, with no Python UDFs.

A document's expected copy count is its source's target size divided by its actual size. These rates
are cumulatively summed per source and shifted by one random offset, and a document is emitted once
for each integer its interval crosses. Documents are sorted by size, so a source's sampled word count
differs from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barscope.llm.groups import Groups, with_running_total
from barscope.llm.rows import repeat_rows, row_key
from barscope.operators.ordering import with_position
from barscope.storage.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal sums are exact, so results do not depend on partitioning.
COPIES_TYPE = "decimal(16, 12)"

Weights = DataFrame | Mapping[str | None, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, preserving all columns."""
    plan = plan_mix(docs, weights, budget, max_copies, seed)
    return repeat_rows(docs, plan, F.col("copies"), most_change=True)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute the copy count for each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Allocates ``budget`` times the corpus word count across sources according to ``weights``, a
    mapping or a DataFrame of ``source`` and ``weight``. Each target is capped at ``max_copies``
    times the source's word count, and the excess is redistributed to the other sources. If all
    sources are capped, the output falls short of the budget.

    Returns one row per input row, with only ``doc_id``, ``size`` (in words), ``source_size``, the
    source's ``target``, ``taken`` (words sampled), ``copies``, ``source`` and ``row_key``. Null text
    has zero words, a null source is its own group, and sources without a positive weight are not
    sampled. Duplicate rows and rows with null IDs count as separate documents. Documents of equal
    size are ordered by a seeded hash of the ID for reproducibility. Empty input returns no rows.
    """
    if budget < 0 or not 0 < max_copies < 10_000:
        raise ValueError(
            "budget must not be negative, and max_copies must be from 1 to 9999"
        )
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    doc_sizes = materialize(docs.select(row_key(docs), "source", word_count, row_id))

    sources = Groups(
        _with_targets(_join_source_weights(doc_sizes, weights), budget, max_copies)
    )
    rate = F.coalesce(F.try_divide("group.target", "group.source_size"), F.lit(0))
    doc_rates = sources.attach_to(doc_sizes, F.struct("source")).select(
        *doc_sizes.columns,
        "group.source_size",
        "group.target",
        rate.cast(COPIES_TYPE).alias("share"),
    )
    order_by = [
        F.desc("size"),
        F.xxhash64("row_key.doc_id", F.lit(seed)),
        "row_key",
        "serial",
    ]
    cumulative_rates = with_running_total(doc_rates, "share", "source", order_by)

    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(10**9)) / 10**9).cast(
        COPIES_TYPE
    )
    interval_end = F.col("running_total").cast("decimal(32, 12)") + offset
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("share"))).cast(
        "long"
    )
    return cumulative_rates.withColumn("copies", copies).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "source",
        "row_key",
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""
    sources = docs.select("source").distinct()
    indexed_sources = with_position(sources, [F.asc_nulls_last("source")], start=0)
    weight_index = (F.col("position") % len(weights)).cast("int")
    return indexed_sources.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def _join_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, DataFrame):
        pairs = F.arrays_zip(
            F.lit(list(weights)), F.lit(list(map(float, weights.values())))
        )
        typed_pairs = pairs.cast("array<struct<source: string, weight: double>>")
        weights = doc_sizes.sparkSession.range(1, numPartitions=1).select(
            F.inline(typed_pairs)
        )
    key = F.struct("source").alias("key")
    word_count = F.sum("size").alias("source_size")
    source_sizes = doc_sizes.groupBy(key).agg(F.count("*").alias("members"), word_count)
    positive_weights = (
        weights.filter("weight > 0").groupBy(key).agg(F.sum("weight").alias("weight"))
    )
    return source_sizes.join(positive_weights, "key", "left").fillna(0, ["weight"])


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` word counts by water-filling, reallocating any excess to uncapped sources."""
    sources, metrics = materialize_with_metrics(sources, words=F.sum("source_size"))
    target_words = budget * (metrics["words"] or 0)
    cap = F.col("source_size") * max_copies
    weight = F.col("weight").cast("double")
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap < weight * scale
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * scale)
            )
        scale = max(scale, (target_words - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped
