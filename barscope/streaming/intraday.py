"""Streaming jobs for intraday bars. Any micro-batch may be heavily skewed toward one symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barscope.functions.dates import utc_day
from barscope.jobs.history import PERIOD_KEY, History
from barscope.jobs.models import MIN_TRAINING_ROWS
from barscope.learning.forests import fit_forests, score_with_forests
from barscope.operators.bars import deduplicate_ticks, hourly_bars
from barscope.operators.detectors import volume_spike_flags
from barscope.operators.indicators import (
    LOOKBACK,
    RETURN,
    VOLUME_BARS,
    engineer_features,
    with_volume_ratio,
)
from barscope.operators.joins import GroupStats
from barscope.operators.series import INTRADAY
from barscope.settings import ForestSettings, Thresholds
from barscope.sources.tables import OHLCV
from barscope.storage.scratch import materialize
from barscope.streaming.runner import for_each_batch
from barscope.warehouse import TICK_KEY, Warehouse

# Refit a forest once its symbol's history has grown by this factor. The intervals grow
# geometrically, so each bar is read only a few times across all refits.
REFIT_GROWTH = 1.5

PREDICTION_COLUMNS = ("forest_score", "train_rows", "cutoff", "flag_iforest")


def keep_hourly_bars(deliveries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain ``hourly_bars``. A late or duplicate bar re-aggregates only its own hour."""
    history = History.intraday(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        ticks = history.alongside(history.bars.merge(_prepare_ticks(batch_df)))
        warehouse.hourly_bars.merge(hourly_bars(ticks))

    return for_each_batch(deliveries, warehouse, "hourly_bars", process_batch)


def keep_volume_spikes(
    deliveries: DataFrame,
    warehouse: Warehouse,
    threshold: float = Thresholds.volume_ratio,
) -> DataStreamWriter:
    """Maintain ``volume_spikes``. A late bar may add or remove spikes on subsequent bars."""
    history = History.intraday(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        scopes = history.reach(
            history.periods_of(history.add(_prepare_ticks(batch_df))), VOLUME_BARS - 1
        )
        ticks = history.bars.read(scopes.with_context).select(*TICK_KEY, "volume")
        flagged = volume_spike_flags(with_volume_ratio(ticks, INTRADAY), threshold)
        spikes = flagged.filter("flag_volume").select(
            *TICK_KEY, "volume", "volume_ratio"
        )
        warehouse.volume_spikes.sync(scopes.affected(spikes), scopes.affected)

    return for_each_batch(deliveries, warehouse, "volume_spikes", process_batch)


def keep_forest_verdicts(
    deliveries: DataFrame,
    warehouse: Warehouse,
    settings: ForestSettings = ForestSettings(),
) -> DataStreamWriter:
    """Score incoming bars with each symbol's latest forest, then refit the forests that are due.

    The first prediction for a bar is final, so alerts are never duplicated or withdrawn. Bars that
    arrive before their symbol has enough history are scored once its first forest is fitted.
    They are part of that forest's training data and are marked ``in_sample``.
    """
    history = History.intraday(warehouse)
    predictions_table = warehouse.forest_verdicts
    forests_table = warehouse.intraday_forests
    columns = dict.fromkeys([*TICK_KEY, RETURN, *settings.features])

    def process_batch(batch_df: DataFrame) -> None:
        batch_hours = history.periods_of(history.add(_prepare_ticks(batch_df)))
        to_refit = GroupStats(_find_symbols_to_refit(warehouse), ["symbol"])
        training_hours = (
            history.index.read().join(to_refit.figures, "symbol").select(*PERIOD_KEY)
        )
        scopes = history.reach(batch_hours.union(training_hours), LOOKBACK)
        ticks = history.bars.read(scopes.with_context)
        recomputed = engineer_features(ticks, INTRADAY).select(*columns)
        features = materialize(scopes.affected(recomputed))

        models = forests_table.read().filter("train_rows > 0").drop("history_bars")
        if to_refit.count:
            training = to_refit.attach_to(features).filter("history_bars > 0")
            fitted = to_refit.attach_to(
                fit_forests(training, INTRADAY, settings, MIN_TRAINING_ROWS)
            )
            models = models.unionByName(
                fitted.filter("is_first").select(*models.columns)
            )

        unscored = features.join(
            predictions_table.read(scopes.affected), list(TICK_KEY), "left_anti"
        )
        scored = score_with_forests(unscored, models, INTRADAY).filter(
            "forest_score IS NOT NULL"
        )
        in_sample = F.coalesce("is_first", F.lit(False)).alias("in_sample")
        predictions_table.merge(
            to_refit.attach_to(scored).select(
                *TICK_KEY, RETURN, *PREDICTION_COLUMNS, in_sample
            )
        )
        # Write the forests last so that a batch replayed after a restart refits the same symbols.
        # Also record initial fits that had too few returns, or every batch would retry them.
        if to_refit.count:
            failed = to_refit.figures.filter("is_first").join(
                fitted, "symbol", "left_anti"
            )
            forests_table.merge(
                fitted.unionByName(failed, allowMissingColumns=True).drop("is_first")
            )

    return for_each_batch(deliveries, warehouse, "forest_verdicts", process_batch)


def read_forest_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the streamed bars flagged by a forest, with its cutoff and training set size."""
    return (
        warehouse.forest_verdicts.read()
        .filter("flag_iforest")
        .drop("day", "flag_iforest")
    )


def _prepare_ticks(deliveries: DataFrame) -> DataFrame:
    return deduplicate_ticks(deliveries, OHLCV).withColumn("day", utc_day("bar_time"))


def _find_symbols_to_refit(warehouse: Warehouse) -> DataFrame:
    current_count = F.col("history_bars")
    bar_counts = (
        warehouse.tick_hours.read()
        .groupBy("symbol")
        .agg(F.sum("bars").alias("history_bars"))
    )
    last_attempts = warehouse.intraday_forests.read().select(
        "symbol", "train_rows", current_count.alias("_then")
    )
    refit_threshold = F.coalesce(
        F.col("_then") * REFIT_GROWTH, F.lit(MIN_TRAINING_ROWS)
    )
    to_refit = bar_counts.join(last_attempts, "symbol", "left").filter(
        current_count > refit_threshold
    )
    return to_refit.select(
        "symbol", current_count, F.isnull("train_rows").alias("is_first")
    )
