"""Run markers that tell an incremental refresh whether it can resume from a batch run's output."""

from __future__ import annotations

from barscope.storage import files
from barscope.storage.table import MissingTableError
from barscope.warehouse import Warehouse

# The origin ``market_data`` must have for an incremental refresh to resume from a batch run.
RETAINED_BARS_ORIGIN = "kept bars"


def record_batch_run(warehouse: Warehouse, origin: str | None = None) -> None:
    """Write a marker before a batch run modifies the tables, invalidating earlier refresh state.

    Pass ``origin`` if the run changes the source that ``market_data`` is built from.
    """
    marker_path = _run_marker_path(warehouse, count_batch_runs(warehouse) + 1)
    files.write_text(warehouse.spark, marker_path, origin or _latest_origin(warehouse))


def count_batch_runs(warehouse: Warehouse) -> int:
    run_numbers = files.list_names(
        warehouse.spark, warehouse.location("batch_runs"), "[0-9]*"
    )
    return max(map(int, run_numbers), default=0)


def require_history(warehouse: Warehouse) -> None:
    """Raise if ``market_data`` exists but was not built from ``bar_store``.

    Recomputing from a different set of bars would delete the existing rows.
    """
    has_bars = (
        _latest_origin(warehouse) == RETAINED_BARS_ORIGIN
        and warehouse.bar_store.exists()
    )
    if warehouse.market_data.exists() and not has_bars:
        raise MissingTableError(
            "market_data was not built from bar_store; run the feature job on the main feed, with "
            "keep_bars and without fill, or stream all deliveries into a new warehouse"
        )


def _latest_origin(warehouse: Warehouse) -> str:
    last_run = count_batch_runs(warehouse)
    return (
        files.read_text(warehouse.spark, _run_marker_path(warehouse, last_run))
        if last_run
        else RETAINED_BARS_ORIGIN
    )


def _run_marker_path(warehouse: Warehouse, run_number: int) -> str:
    return f"{warehouse.location('batch_runs')}/{run_number:06d}"
