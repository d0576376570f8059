"""Rolling window expressions for time series. Window sizes are in rows, not hours."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from airshed.functions.numeric import holds, round_binary

# Number of consecutive identical readings at which a sensor is considered frozen.
FROZEN_WINDOW_SIZE = 6


def trailing_window(window: WindowSpec, size: int) -> WindowSpec:
    """Return a window frame over the last ``size`` rows, including the current row."""
    return window.rowsBetween(1 - size, 0)


def is_frozen(
    value_col: str, window: WindowSpec, size: int = FROZEN_WINDOW_SIZE
) -> Column:
    """Return whether the last ``size`` rows share one non-null value; false if there are fewer rows."""
    lag_matches = [
        F.lag(value_col, offset).over(window) == F.col(value_col)
        for offset in range(1, size)
    ]
    return holds(reduce(and_, lag_matches, F.col(value_col).isNotNull()))


def diff_from_previous(value_col: str, window: WindowSpec) -> Column:
    """Return the current row's value minus the previous row's value."""
    return F.col(value_col) - F.lag(value_col).over(window)


def trend_columns(
    value_col: str, window: WindowSpec, window_sizes: Sequence[int]
) -> dict[str, Column]:
    """Build rolling means, lags of 1 and 3 rows and a one-row delta, prefixed with ``value_col``."""
    means = {
        f"{value_col}_roll{size}h": round_binary(
            F.avg(value_col).over(trailing_window(window, size)), 3
        )
        for size in window_sizes
    }
    lags = {
        f"{value_col}_lag{offset}h": F.lag(value_col, offset).over(window)
        for offset in (1, 3)
    }
    return {
        **means,
        **lags,
        f"{value_col}_delta1h": round_binary(diff_from_previous(value_col, window), 3),
    }
