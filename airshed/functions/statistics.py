"""Aggregate expressions that return null, rather than NaN or an error, when undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions import ColumnOrName, as_column
from airshed.functions.numeric import round_for_comparison

# Smaller differences between means are floating-point error caused by summation order.
MEAN_TOLERANCE = 1e-9


def has_variation(value: ColumnOrName, tolerance: float = 0.0) -> Column:
    """Whether a group's values vary. Uses the range, as a merged variance is too imprecise."""
    value_range = F.max(value) - F.min(value)
    return (value_range > 0) & (value_range >= tolerance)


def correlation(x: ColumnOrName, y: ColumnOrName, tolerance: float = 0.0) -> Column:
    """Pearson's r over rows that have both values; null if either is constant.

    Spark's ``corr`` raises on a constant column in ANSI mode, even inside a ``when``.
    """
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    clamped = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    return F.when(has_variation(x, tolerance) & has_variation(y, tolerance), clamped)


def trend_line(
    x: ColumnOrName, y: ColumnOrName, tolerance: float = 0.0
) -> list[Column]:
    """``slope`` and ``intercept`` of the least-squares line of y on x; null if x is constant."""
    raw_slope = F.when(
        has_variation(y, tolerance), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    ).otherwise(0.0)
    slope = F.when(has_variation(x, tolerance), raw_slope)
    return [slope.alias("slope"), (F.avg(y) - slope * F.avg(x)).alias("intercept")]


def error_metrics(actual: ColumnOrName, predicted: ColumnOrName) -> list[Column]:
    """``mae`` and ``r2`` of a prediction; r2 is null if the actual value is constant."""
    error = as_column(actual) - as_column(predicted)
    r2 = 1 - F.try_divide(F.avg(error * error), F.var_pop(actual))
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.when(has_variation(actual), r2).alias("r2"),
    ]


def lowest_by(label: ColumnOrName, mean: ColumnOrName) -> Column:
    """The label of the lowest non-null mean. Unlike ``min_by``, ties go to the smallest label."""
    mean = as_column(mean)
    sort_key = F.struct(
        round_for_comparison(mean).alias("mean"), as_column(label).alias("label")
    )
    return F.min(F.when(mean.isNotNull(), sort_key))["label"]


def highest_by(label: ColumnOrName, mean: ColumnOrName) -> Column:
    """The label of the highest non-null mean; ties go to the smallest label."""
    return lowest_by(label, -as_column(mean))
