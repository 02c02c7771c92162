"""Run configuration: run timestamp, date range, and anomaly detector settings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

HISTORY_START = date(2023, 1, 1)


def as_utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to UTC. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def wall_clock() -> datetime:
    return datetime.now(UTC).replace(microsecond=0)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the rule-based detectors. A bar must strictly exceed one to be flagged."""

    zscore: float = 2.5
    iqr_multiplier: float = 2.0
    volume_ratio: float = 2.5


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters, including the fraction of each series to flag."""

    features: tuple[str, ...] = (
        "daily_return_pct",
        "volume_ratio",
        "daily_range_pct",
        "bb_width",
    )
    trees: int = 200
    sample_size: int = 256
    contamination: float = 0.04
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 1:
            raise ValueError("a forest needs at least one tree and one sampled row")
        if not 0 <= self.contamination <= 1:
            raise ValueError(
                f"contamination must be between 0 and 1, not {self.contamination}"
            )

    @property
    def rows_drawn(self) -> int:
        """Maximum number of rows sampled from a series across all trees."""
        return self.trees * self.sample_size


@dataclass(frozen=True)
class Run:
    """Configuration for a single job run.

    ``at`` is the timestamp recorded on anomalies, alerts and the audit row. Bars dated ``start``
    through ``end`` are processed; ``end`` defaults to the run date. ``received_before`` excludes
    data that arrived later, to reproduce the input of an earlier run.

    If ``at`` is omitted, it comes from ``clock``, which streaming jobs call for each micro-batch.
    """

    at: datetime | None = None
    start: date = HISTORY_START
    end: date | None = None
    received_before: datetime | None = None
    thresholds: Thresholds = Thresholds()
    forest: ForestSettings = ForestSettings()
    clock: Callable[[], datetime] | None = None

    def __post_init__(self) -> None:
        if self.at is None and self.clock is None:
            object.__setattr__(self, "clock", wall_clock)
        object.__setattr__(self, "at", as_utc(self.at or self.clock()))
        if self.received_before is not None:
            object.__setattr__(self, "received_before", as_utc(self.received_before))
        if self.last_day < self.start:
            raise ValueError(
                f"the range ends on {self.last_day}, before its start {self.start}"
            )

    @property
    def last_day(self) -> date:
        return self.end or self.at.date()

    def now(self) -> Run:
        """Return a copy with the current clock time, or this run if its timestamp is fixed."""
        return replace(self, at=self.clock()) if self.clock else self
