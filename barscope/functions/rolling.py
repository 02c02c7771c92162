"""Rolling statistics that return null unless the window frame is full and has no missing values.

Spark aggregates skip nulls and accept partial frames, and a sliding frame is recomputed for every
row. Counting the non-null values in each frame would triple that work. Instead, nulls are replaced
with NaN, which propagates to exactly the frames that contain it, and the row number is used to
exclude partial frames.

The value and window are SQL strings, such as ``"close"`` and ``"PARTITION BY a ORDER BY b"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rolling_mean(value: str, window_size: int, window_spec: str) -> Column:
    return F.expr(
        f"{_over_full_frame('sum', value, window_size, window_spec)} / {window_size}"
    )


def rolling_deviation(value: str, window_size: int, window_spec: str) -> Column:
    """Return the rolling sample standard deviation."""
    return F.expr(_over_full_frame("stddev_samp", value, window_size, window_spec))


def _over_full_frame(
    aggregate: str, value: str, window_size: int, window_spec: str
) -> str:
    filled = f"coalesce(double({value}), double('NaN'))"
    result = (
        f"{aggregate}({filled}) OVER ({window_spec} ROWS {window_size - 1} PRECEDING)"
    )
    return f"if(row_number() OVER ({window_spec}) >= {window_size}, nanvl({result}, NULL), NULL)"
