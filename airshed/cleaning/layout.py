"""Column order shared by all Silver tables: readings, calendar columns, window features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.functions.calendar import calendar_columns


def with_calendar(df: DataFrame, time_col: str, after: Sequence[str]) -> DataFrame:
    """Insert calendar columns following the ``after`` columns. Call last to avoid shuffling them."""
    calendar_cols = [
        column.alias(name) for name, column in calendar_columns(time_col).items()
    ]
    leading_cols = [name for name in after if name in df.columns]
    return df.select(
        *leading_cols,
        *calendar_cols,
        *[name for name in df.columns if name not in after],
    )
