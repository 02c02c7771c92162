"""Isolation forests over series of bars.

A bounded series is fitted and scored in one task. An unbounded series is fitted on a uniform
sample, sized to the total rows drawn by all trees, and every row is then scored in blocks.
"""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import barscope.settings
from barscope.learning import forest_tasks, isolation
from barscope.operators.partitions import estimate_task_count
from barscope.operators.quantiles import exact_quantiles
from barscope.operators.series import DAILY, MARKET, Series
from barscope.operators.statistics import standardize, with_aggregates, with_quantiles
from barscope.settings import ForestSettings
from barscope.storage.scratch import materialize

# Pickle these modules by value, so executors need NumPy and PyArrow but not this package.
for module in (barscope.settings, isolation, forest_tasks):
    cloudpickle.register_pickle_by_value(module)

SCALED_NAMES = {
    "daily_return_pct": "z_return",
    "volume_ratio": "z_volume_ratio",
    "daily_range_pct": "z_range",
    "bb_width": "z_bb_width",
}

# Maximum number of copies per task when replicating a forest across the blocks of a long series.
COPIES_PER_RELAY = 2048


def add_forest_flags(
    rows: DataFrame, series: Series = DAILY, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Add ``forest_score``, and ``flag_iforest`` for the top-scoring fraction of each series.

    Uses the configured features that are present in the input, standardized per series. The
    result does not depend on row order, partitioning or other series.
    """
    settings = restrict_to_available_features(settings, rows)
    if series.bounded:
        scored_df = rows.groupBy(*series.keys).applyInArrow(
            lambda bars: forest_tasks.fit_and_score_series(bars, settings),
            _extend_schema(rows, "forest_score double, cutoff double"),
        )
    else:
        sized_df = _with_sizes(rows, series)
        models = _fit(
            _sample(sized_df, series, settings), series, settings, with_cutoff=False
        )
        scores = _score_training_rows(sized_df, models, series).select(
            *rows.columns, "forest_score"
        )
        quantiles = {"cutoff": 1 - settings.contamination}
        scored_df = with_quantiles(
            materialize(scores), "forest_score", quantiles, series
        )
    return _flag_above_cutoff(scored_df).select(
        *rows.columns, "forest_score", "flag_iforest"
    )


def standardize_features(rows: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add per-series z-scores of the features used by the forest."""
    return standardize(rows, SCALED_NAMES, series)


def add_pooled_forest_flags(
    bars: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score and flag all daily bars with a single forest, using features standardized per symbol.

    Pooling lets short series be scored too, and makes scores comparable across symbols.
    """
    scaled_names = {
        name: f"_scaled_{name}"
        for name in restrict_to_available_features(settings, bars).features
    }
    scaled_df = standardize(bars, scaled_names, DAILY).select(
        *MARKET.order, *scaled_names.values()
    )
    pooled_settings = replace(settings, features=tuple(scaled_names.values()))
    return add_forest_flags(materialize(scaled_df), MARKET, pooled_settings).drop(
        *scaled_names.values()
    )


def fit_forests(
    rows: DataFrame,
    series: Series = DAILY,
    settings: ForestSettings = ForestSettings(),
    min_rows: int = 1,
) -> DataFrame:
    """Fit one model per series with at least ``min_rows`` rows.

    Each model has ``train_rows``, ``cutoff`` and ``forest`` columns. Models for unbounded series
    are fitted eagerly and materialized, so they are cheap to reuse.
    """
    settings = restrict_to_available_features(settings, rows)
    sized_df = _with_sizes(rows, series).filter(F.col("_size") >= min_rows)
    if series.bounded:
        return _fit(sized_df, series, settings, with_cutoff=True)
    models = materialize(
        _fit(_sample(sized_df, series, settings), series, settings, with_cutoff=True)
    )

    # Models fitted on a sample need their cutoff recomputed over the full series.
    sampled_models = models.filter(F.col("train_rows") > settings.rows_drawn)
    if sampled_models.isEmpty():
        return models
    long_series = sized_df.filter(F.col("_size") > settings.rows_drawn)
    keys = [*series.keys, "train_rows"]
    scores = _score_training_rows(long_series, sampled_models, series).select(
        *keys, "forest_score"
    )
    quantiles = {"_exact": 1 - settings.contamination}
    cutoffs = materialize(
        exact_quantiles(materialize(scores), "forest_score", keys, quantiles)
    )
    cutoff = F.coalesce("_exact", "cutoff").alias("cutoff")
    return models.join(F.broadcast(cutoffs), keys, "left").select(
        *keys, cutoff, "forest"
    )


def score_with_forests(
    rows: DataFrame, models: DataFrame, series: Series = DAILY
) -> DataFrame:
    """Score rows with models from ``fit_forests``, either newly fitted or loaded from storage.

    Adds ``forest_score``, ``train_rows`` and ``cutoff`` (null if the series has no model), and
    ``flag_iforest``.
    """
    keys = list(series.keys)
    if not keys:
        return _flag_above_cutoff(_score_with_single_model(rows, models))
    if series.bounded:
        return _flag_above_cutoff(_score_groups(rows, models, keys))
    series_sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    # Only multi-block series need their size, so the broadcast has at most one row per full block.
    long_series = F.broadcast(
        materialize(series_sizes.filter(F.col("_size") > series.block_rows))
    )
    sized_dfs = (
        df.join(long_series, keys, "left").fillna({"_size": 1}) for df in (rows, models)
    )
    scored_df = _score_in_blocks(*sized_dfs, series)
    return _flag_above_cutoff(
        scored_df.select(*rows.columns, "forest_score", "train_rows", "cutoff")
    )


def restrict_to_available_features(
    settings: ForestSettings, rows: DataFrame
) -> ForestSettings:
    """Return a copy of the settings with only the features present in ``rows``."""
    available_features = tuple(
        name for name in settings.features if name in rows.columns
    )
    if not available_features:
        raise ValueError(
            f"a forest needs at least one of the columns {settings.features}"
        )
    return replace(settings, features=available_features)


def _flag_above_cutoff(scored_df: DataFrame) -> DataFrame:
    exceeds_cutoff = F.col("forest_score") > F.col("cutoff")
    return scored_df.withColumn(
        "flag_iforest", F.coalesce(exceeds_cutoff, F.lit(False))
    )


def _extend_schema(rows: DataFrame, new_columns_ddl: str) -> str:
    return f"{rows.schema.toNullable().toDDL()}, {new_columns_ddl}"


def _with_sizes(rows: DataFrame, series: Series) -> DataFrame:
    return with_aggregates(rows, {"_size": "count(*)"}, series)


def _row_hash(series: Series, seed: int, modulus: Column) -> Column:
    """Return a pseudorandom value in ``[0, modulus)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(F.lit(seed), *series.keys, *series.order), modulus)


def _sample(sized_df: DataFrame, series: Series, settings: ForestSettings) -> DataFrame:
    sample = sized_df.filter(
        _row_hash(series, settings.seed, F.col("_size")) < settings.rows_drawn
    )
    return _repartition_for_compute(sample, *series.keys) if series.keys else sample


def _repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit count to prevent AQE coalescing."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _fit(
    sized_df: DataFrame, series: Series, settings: ForestSettings, with_cutoff: bool
) -> DataFrame:
    metadata_columns = [*series.keys, "train_rows"]
    train_df = sized_df.select(
        *series.keys, F.col("_size").alias("train_rows"), *settings.features
    )
    return train_df.groupBy(*series.keys).applyInArrow(
        lambda bars: forest_tasks.fit_series(
            bars, settings, metadata_columns, with_cutoff
        ),
        _extend_schema(
            train_df.select(*metadata_columns),
            f"cutoff double, forest {forest_tasks.FOREST_TYPE}",
        ),
    )


def _score_training_rows(
    sized_df: DataFrame, models: DataFrame, series: Series
) -> DataFrame:
    if not series.keys:
        return _score_with_single_model(sized_df, models)
    return _score_in_blocks(
        sized_df, models.withColumn("_size", F.col("train_rows")), series
    )


def _score_groups(rows: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    # Re-alias the columns to avoid ambiguous references when the models derive from the rows.
    model_columns = [
        F.col(name).alias(name) for name in (*keys, "train_rows", "cutoff", "forest")
    ]
    cogrouped = rows.groupBy(*keys).cogroup(
        models.select(*model_columns).groupBy(*keys)
    )
    new_columns_ddl = "forest_score double, train_rows bigint, cutoff double"
    return cogrouped.applyInArrow(
        forest_tasks.score_group, _extend_schema(rows, new_columns_ddl)
    )


def _score_in_blocks(
    sized_df: DataFrame, sized_models: DataFrame, series: Series
) -> DataFrame:
    """Salt each series into blocks based on its size, and score each with a copy of its forest.

    Thousands of forests are too large to broadcast. They are replicated in two stages, so that no
    single task has to make all the copies for the longest series. The forest of a single-block
    series is not replicated, and is shuffled only for the cogroup.
    """
    num_blocks = F.ceil(F.col("_size") / series.block_rows)
    chunk_start = F.col("_relay")
    chunk_starts = F.sequence(F.lit(0), num_blocks - 1, F.lit(COPIES_PER_RELAY))
    block_ids = F.sequence(
        chunk_start, F.least(chunk_start + COPIES_PER_RELAY, num_blocks) - 1
    )
    model_replicas = (
        sized_models.filter(num_blocks > 1)
        .withColumn("_relay", F.explode(chunk_starts))
        .transform(_repartition_for_compute, *series.keys, "_relay")
        .withColumn("_block", F.explode(block_ids))
        .drop("_relay")
        .unionByName(
            sized_models.filter(num_blocks == 1).withColumn("_block", F.lit(0))
        )
    )
    salted_df = sized_df.withColumn("_block", _row_hash(series, 0, num_blocks)).drop(
        "_size"
    )
    # Use at least two partitions: Spark would reshuffle a single one as not partitioned by key.
    keys = [*series.keys, "_block"]
    num_partitions = max(
        2, estimate_task_count(sized_df), estimate_task_count(model_replicas, wide=True)
    )
    partitioned_dfs = (
        df.repartition(num_partitions, *keys) for df in (salted_df, model_replicas)
    )
    return _score_groups(*partitioned_dfs, keys).drop("_block")


def _score_with_single_model(rows: DataFrame, model_df: DataFrame) -> DataFrame:
    """Score rows without a shuffle; a single forest is small enough to ship in the UDF closure."""
    model_rows = model_df.collect()
    model = model_rows[0].asDict(recursive=True) if model_rows else {}
    serialized_forest = model.get("forest")

    @F.arrow_udf("double")
    def forest_score(features: pa.Array) -> pa.Array:
        bars = pa.RecordBatch.from_struct_array(features)
        return pa.array(forest_tasks.apply_forest(serialized_forest, bars))

    score = (
        forest_score(F.struct(*serialized_forest["features"]))
        if serialized_forest
        else F.lit(None)
    )
    return rows.withColumns(
        {
            "forest_score": score.cast("double"),
            "train_rows": F.lit(model.get("train_rows")).cast("bigint"),
            "cutoff": F.lit(model.get("cutoff")).cast("double"),
        }
    )
