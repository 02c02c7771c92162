"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a whole group in one task, and ``percentile_approx`` is inexact and
does not interpolate. This module locates the target ranks by histogram refinement instead:

1. Bucket each group's values into log-scale bands about 6% wide, and select the histogram cell
   containing each target rank. Doubles span fewer than 50,000 such bands.
2. While a selected cell has too many values, subdivide it and select the cell containing the rank.
   A cell of identical values is resolved immediately, regardless of its size.
3. Sort the few values remaining in the selected cells and look up the target ranks.

Every pass aggregates before shuffling, so a task only ever collects a bounded list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barscope.functions.numeric import finite, quoted
from barscope.operators.joins import GroupStats

GROUP_SIZE = "group_size"

MAX_VALUES_TO_SORT = 20_000
BANDS_PER_LOG_UNIT = 16
REFINEMENT_CELLS = 16_384

# Below the natural logarithm of the smallest positive double.
MIN_LOG = -746

# A cell stores the min, max and count of its values. Once selected for a rank,
# it also stores that rank's offset within the cell.
CELL_STATS_SQL = (
    "struct(min(_value) AS low, max(_value) AS high, count(*) AS size) AS _counted"
)
SORTED_CELLS_SQL = "sort_array(collect_list(_counted)) AS _cells"
UNRESOLVED_CELL_SQL = "_cell.low < _cell.high"


def exact_quantiles(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    max_to_sort: int = MAX_VALUES_TO_SORT,
) -> DataFrame:
    """Return ``group_size`` and the named quantiles for each group that has a finite value.

    Quantile p is interpolated linearly at the zero-based position p * (n - 1). Rows with a null
    key are excluded. ``df`` is read more than once, so it should be cheap to scan.
    """
    if not all(0 <= p <= 1 for p in quantiles.values()):
        raise ValueError(f"quantiles must be between 0 and 1: {dict(quantiles)}")
    values = (
        df.select(*keys, finite(quoted(column)).alias("_value"))
        .dropna()
        .withColumn("_band", F.expr(_build_band_expr("_value")))
    )
    positions = {
        name: f"({GROUP_SIZE} - 1) * {float(p)}D" for name, p in quantiles.items()
    }
    ranks = ", ".join(
        f"floor({position}), ceil({position})" for position in positions.values()
    )

    target_cells = _find_bands_for_ranks(values, keys, ranks)
    is_oversized = F.expr(f"{UNRESOLVED_CELL_SQL} AND _cell.size > {max_to_sort}")
    while True:
        observation = Observation()
        observed = target_cells.observe(
            observation, F.count_if(is_oversized).alias("crowded")
        )
        cells = GroupStats(observed, [*keys, "_band"])
        candidates = cells.attach_to(values).filter(
            "_value BETWEEN _cell.low AND _cell.high"
        )
        if not observation.get["crowded"]:
            break
        target_cells = cells.figures.filter(~is_oversized).unionByName(
            _refine_cells(candidates.filter(is_oversized), keys)
        )

    quantile_exprs = [
        f"{_build_interpolation_expr(position)} AS {quoted(name)}"
        for name, position in positions.items()
    ]
    return _collect_candidates(candidates, cells.figures, keys).select(
        *keys, GROUP_SIZE, *map(F.expr, quantile_exprs)
    )


def _find_bands_for_ranks(
    values: DataFrame, keys: Sequence[str], ranks: str
) -> DataFrame:
    return (
        values.groupBy(*keys, "_band")
        .agg(F.expr(CELL_STATS_SQL))
        .groupBy(*keys)
        .agg(F.expr(f"sum(_counted.size) AS {GROUP_SIZE}"), F.expr(SORTED_CELLS_SQL))
        .filter(f"{GROUP_SIZE} > 0")
        .selectExpr("*", f"explode(array_distinct(array({ranks}))) AS _rank")
        .selectExpr("*", f"{_build_cell_lookup_expr('_rank')} AS _cell")
        .selectExpr("*", f"{_build_band_expr('_cell.low')} AS _band")
        .drop("_cells")
    )


def _refine_cells(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_cols = [*keys, GROUP_SIZE, "_rank", "_band", "_cell"]
    subcell = F.expr(
        f"floor((_value - _cell.low) / (_cell.high - _cell.low) * {REFINEMENT_CELLS})"
    )
    return (
        candidates.groupBy(*group_cols, subcell)
        .agg(F.expr(CELL_STATS_SQL))
        .groupBy(*group_cols)
        .agg(F.expr(SORTED_CELLS_SQL))
        .withColumn("_cell", F.expr(_build_cell_lookup_expr("_cell.offset")))
        .drop("_cells")
    )


def _collect_candidates(
    candidates: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect the selected cells' values into one array per group, sorted by rank and value."""
    resolved = cells.filter(f"NOT {UNRESOLVED_CELL_SQL}").selectExpr(
        "*", "_cell.low AS _value"
    )
    entry_sql = f"struct(_rank, _value, if({UNRESOLVED_CELL_SQL}, int(_cell.offset), 0) AS _offset)"
    return (
        candidates.filter(UNRESOLVED_CELL_SQL)
        .unionByName(resolved)
        .groupBy(*keys, GROUP_SIZE)
        .agg(F.expr(f"sort_array(collect_list({entry_sql})) AS _candidates"))
    )


def _build_band_expr(value: str) -> str:
    """Build SQL for a log-scale band index that is non-decreasing in ``value``."""
    magnitude = f"floor((ln(abs({value})) - {MIN_LOG}) * {BANDS_PER_LOG_UNIT})"
    return f"coalesce(int(signum({value}) * {magnitude}), 0)"


def _build_cell_lookup_expr(rank: str) -> str:
    """Build SQL that scans the sorted cells for the one containing ``rank``."""
    return f"""aggregate(
        _cells,
        struct(0D AS low, 0D AS high, 0L AS size, {rank} AS offset),
        (found, cell) -> if(
            found.offset < found.size,
            found,
            struct(cell.low, cell.high, cell.size, found.offset - found.size AS offset)))"""


def _build_interpolation_expr(position: str) -> str:
    def value_at(rank: str) -> str:
        rank_candidates = f"filter(_candidates, candidate -> candidate._rank = {rank})"
        return f"{rank_candidates}[{rank_candidates}[0]._offset]._value"

    lower = value_at(f"floor({position})")
    upper = value_at(f"ceil({position})")
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
