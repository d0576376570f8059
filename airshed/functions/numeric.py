"""Range checks, percentages and rounding. Nulls represent missing values and are preserved.

The range checks are applied to dozens of columns at once. Each is a single SQL expression, which
avoids the many JVM calls needed to build the equivalent from ``Column`` operators.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions import ColumnOrName, as_column, quoted

Limits = tuple[float, float]

UNLIMITED: Limits = (-math.inf, math.inf)


def null_if_not_finite(expression: str) -> Column:
    """Return a SQL expression's value, or null for NaN and infinities (where ``x - x`` is NaN).

    Unlike a ``CASE``, this lets Spark evaluate an expensive expression once, in its own small
    generated method. Otherwise the code for a wide row of parsed columns exceeds the JVM's method
    size limit for compilation.
    """
    return F.expr(f"nanvl(({expression}) + (({expression}) - ({expression})), NULL)")


def _to_sql_literals(limits: Limits) -> list[str]:
    return [f"double('{limit}')" for limit in limits]


def null_if_out_of_range(name: str, limits: Limits) -> Column:
    """Return a column's value if it is within the inclusive limits, otherwise null."""
    value, (low, high) = quoted(name), _to_sql_literals(limits)
    return F.expr(f"CASE WHEN {value} >= {low} AND {value} <= {high} THEN {value} END")


def clip(name: str, limits: Limits) -> Column:
    """Clip a column's values to the limits, preserving nulls."""
    value, (low, high) = quoted(name), _to_sql_literals(limits)
    return F.expr(f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))")


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total``, or null when the total is 0."""
    return F.try_divide(as_column(part) * 100.0, as_column(total))


def round_binary(value: ColumnOrName, digits: int) -> Column:
    """Round half-even in floating point, avoiding the per-row decimal allocation of ``bround``."""
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale


def round_for_comparison(value: ColumnOrName, digits: int = 9) -> Column:
    """Round off floating-point error in a sum or mean so that summation order cannot affect rankings."""
    return F.round(as_column(value), digits)
