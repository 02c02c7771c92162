"""Arithmetic that returns null for undefined results, and tolerance-based float comparisons.

An operand is a number or a SQL expression, such as ``"close"`` or ``"high - low"``, cast to double.
Each formula is passed to Spark as a single SQL string. Built with Column operators, the detectors
alone would need thousands of JVM calls, which a stream would repeat for every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance for equality. A standard deviation below this value is treated as zero.
TOLERANCE = 1e-9

Operand = str | float


def quoted(column: str) -> str:
    """Quote and escape a column name for use as an operand."""
    return "`" + column.replace("`", "``") + "`"


def finite(value: Operand) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(_finite(_double(value)))


def ratio(numerator: Operand, denominator: Operand) -> Column:
    """Return the quotient, or null where it is undefined."""
    return F.expr(_ratio(numerator, denominator))


def percent_change(value: Operand, base: Operand) -> Column:
    return finite(f"100 * (try_divide({_double(value)}, {_double(base)}) - 1)")


def exceeds(value: Operand, threshold: Operand) -> Column:
    """Check if ``value`` exceeds ``threshold`` beyond tolerance. False if either is null or NaN."""
    return F.expr(_exceeds(value, threshold))


def outside(value: Operand, lower: Operand, upper: Operand) -> Column:
    return F.expr(f"{_exceeds(value, upper)} OR {_exceeds(lower, value)}")


def differs(left: str, right: str, tolerance: float = TOLERANCE) -> Column:
    """Check if two numbers differ by more than the relative tolerance. Two nulls are equal."""
    mismatch = (
        f"{_exceeds(left, right, tolerance)} OR {_exceeds(right, left, tolerance)}"
    )
    return F.expr(f"isnull({left}) != isnull({right}) OR {mismatch}")


def zscore(value: Operand, mean: Operand, stddev: Operand) -> Column:
    """Return the z-score, or null where the standard deviation is effectively zero."""
    zscore_expr = _ratio(f"{_double(value)} - {_double(mean)}", stddev)
    return F.expr(f"if({_double(stddev)} >= {TOLERANCE}, {zscore_expr}, NULL)")


def round_half_even(value: Operand, places: int) -> Column:
    """Round half to even, treating values within tolerance of a midpoint as ties.

    Means of prices in cents often miss the midpoint only because of floating-point error.
    """
    scale = 10**places
    scaled = f"{_double(value)} * {scale}"
    nearest_half = f"rint({scaled} * 2) / 2"
    is_half = f"abs({scaled} - {nearest_half}) <= {_double(TOLERANCE * scale)}"
    # Adding zero normalizes -0.0 to 0.0.
    return F.expr(f"rint(if({is_half}, {nearest_half}, {scaled})) / {scale} + 0")


def _double(value: Operand) -> str:
    return f"double({value})" if isinstance(value, str) else f"double('{float(value)}')"


def _finite(value: str) -> str:
    # Spark orders NaN above infinity, so one comparison catches both.
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def _ratio(numerator: Operand, denominator: Operand) -> str:
    return _finite(f"try_divide({_double(numerator)}, {_double(denominator)})")


def _exceeds(value: Operand, threshold: Operand, tolerance: float = TOLERANCE) -> str:
    value = _double(value)
    threshold = _double(threshold)
    abs_tolerance = f"greatest(abs({value}), abs({threshold})) * {_double(tolerance)}"
    return f"coalesce({value} - {threshold} > {abs_tolerance}, false)"
