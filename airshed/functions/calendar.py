"""Date parts and seasons for local, timezone-naive timestamps.

Nothing here converts to a timezone-aware timestamp (as ``date_trunc`` and ``unix_micros`` would),
so the session time zone and daylight saving time never shift a reading.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions import ColumnOrName, as_column

HOURS = range(24)
MONTHS = range(1, 13)

# Dashboard labels for the months and for the rainy, dry and transition seasons.
MONTH_LABELS = [
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
]
SEASON_LABELS = ("Chuva", "Seca", "Transição")

# First and last month of the dry (burning) season, which follows the rainy season.
DRY_MONTHS = (7, 10)


def in_dry_season(month: ColumnOrName) -> Column:
    """Return whether a month number falls in the dry season."""
    return as_column(month).between(*DRY_MONTHS)


def season(month: ColumnOrName, labels: tuple[str, ...] = SEASON_LABELS) -> Column:
    """Map a month number to its season label."""
    month = as_column(month)
    rainy, dry, transition = labels
    dry_start, dry_end = DRY_MONTHS
    return (
        F.when(month < dry_start, rainy)
        .when(month <= dry_end, dry)
        .when(month > dry_end, transition)
    )


def month_label(month: ColumnOrName) -> Column:
    """Map a month number to its three-letter label."""
    return F.get(F.lit(MONTH_LABELS), as_column(month) - 1)


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour of the day as a chart label, such as ``8h``."""
    return F.concat(as_column(hour).cast("string"), F.lit("h"))


def day_label(date: ColumnOrName) -> Column:
    """Format a date as an ``MM-DD`` chart label."""
    return F.substring(as_column(date).cast("string"), -5, 5)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(F.to_date(timestamp), "week")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = F.to_date(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def elapsed_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since 0001-01-01. The result is non-negative and exact as a bigint."""
    since_origin = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.call_function("div", since_origin, F.expr("INTERVAL '0.000001' SECOND"))


def encode_cyclical(name: str, value: ColumnOrName, period: int) -> dict[str, Column]:
    """Encode a cyclical value as ``<name>_sin`` and ``<name>_cos``, so that 23h is adjacent to 0h."""
    angle = as_column(value) * math.tau / period
    components = {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}
    return {
        key: F.when(F.abs(component) < 1e-9, 0.0).otherwise(component)
        for key, component in components.items()
    }


def calendar_columns(timestamp: ColumnOrName) -> dict[str, Column]:
    """Build the twelve calendar columns of the Silver tables, with lowercase season labels."""
    month = F.month(timestamp)
    hour = F.hour(timestamp)
    weekday = F.weekday(timestamp)
    return {
        "year": F.year(timestamp),
        "month": month,
        "day": F.dayofmonth(timestamp),
        "hour": hour,
        "weekday": weekday,
        "is_weekend": (weekday >= 5).cast("int"),
        "season": season(month, tuple(label.lower() for label in SEASON_LABELS)),
        "is_dry_season": in_dry_season(month).cast("int"),
        **encode_cyclical("hour", hour, len(HOURS)),
        **encode_cyclical("month", month, len(MONTHS)),
    }
