"""Validation of community sensors against the official stations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.feeds import SENSOR, STATION
from airshed.functions.calendar import HOURS, hour_label, hour_start
from airshed.functions.statistics import (
    MEAN_TOLERANCE,
    correlation,
    highest_by,
    lowest_by,
)
from airshed.operators.frames import densify_axis

# Two diurnal profiles are concordant when their extremes are at most this many hours apart.
MAX_CONCORDANT_HOUR_DIFF = 3

MIN_PAIRS_FOR_CORRELATION = 3

# Timestamp and value columns used to build each feed's diurnal profile.
_COMPARISON_COLUMNS = {STATION: ("measured_at", "pm25"), SENSOR: ("created_at", "aqi")}


def _aggregate_by_hour_of_day(
    df: DataFrame, feed: str, keys: Sequence[str]
) -> DataFrame:
    """Aggregate a feed by hour of day into ``<feed>_n``, ``<feed>_sum`` and ``<feed>_mean``."""
    time_col, value_col = _COMPARISON_COLUMNS[feed]
    return (
        df.filter(F.col(time_col).isNotNull())
        .groupBy(*keys, F.hour(time_col).alias("hour"))
        .agg(
            F.count(value_col).alias(f"{feed}_n"), F.sum(value_col).alias(f"{feed}_sum")
        )
        .withColumn(f"{feed}_mean", F.try_divide(f"{feed}_sum", f"{feed}_n"))
    )


def compare_diurnal_profiles(
    station_hours: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare mean station PM2.5 and sensor AQI by hour of day for sites with both feeds."""

    def build_profile(df: DataFrame, feed: str) -> DataFrame:
        hourly_df = _aggregate_by_hour_of_day(df, feed, ["site"])
        return densify_axis(hourly_df, ["site"], "hour", HOURS, {f"{feed}_mean": 0.0})

    return (
        build_profile(station_hours, STATION)
        .join(build_profile(readings, SENSOR), ["site", "hour"])
        .select(
            "site",
            "hour",
            hour_label("hour").alias("hour_label"),
            F.col("station_mean").alias("station_pm25"),
            F.col("sensor_mean").alias("sensor_aqi"),
        )
    )


def compare_extreme_hours(
    station_hours: DataFrame,
    readings: DataFrame,
    keys: Sequence[str] = (),
    circular: bool = False,
) -> DataFrame:
    """Check whether stations and sensors agree on the most and least polluted hours of the day.

    Returns one row per ``keys`` group, or a single row for the whole network. If a feed has no
    values, its metrics and the concordance flags are null. With ``circular``, hour differences
    wrap around midnight, so 23h and 0h are one hour apart.
    """

    def is_concordant(extreme: str) -> Column:
        diff = F.abs(F.col(f"station_{extreme}_hour") - F.col(f"sensor_{extreme}_hour"))
        return (
            F.least(diff, len(HOURS) - diff) if circular else diff
        ) <= MAX_CONCORDANT_HOUR_DIFF

    extreme_aggs = {
        f"{feed}_{extreme}_hour": agg_fn("hour", f"{feed}_mean")
        for extreme, agg_fn in (("peak", highest_by), ("low", lowest_by))
        for feed in _COMPARISON_COLUMNS
    }
    mean_aggs = {
        f"{feed}_{value_col}_mean": F.try_divide(
            F.sum(f"{feed}_sum"), F.sum(f"{feed}_n")
        )
        for feed, (_, value_col) in _COMPARISON_COLUMNS.items()
    }
    flag_cols = [
        is_concordant(extreme).alias(f"{extreme}_concordant")
        for extreme in ("peak", "low")
    ]
    return (
        _aggregate_by_hour_of_day(station_hours, STATION, keys)
        .join(
            _aggregate_by_hour_of_day(readings, SENSOR, keys), [*keys, "hour"], "full"
        )
        .groupBy(*keys)
        .agg(
            *[expr.alias(name) for name, expr in {**extreme_aggs, **mean_aggs}.items()]
        )
        .select(*keys, *extreme_aggs, *flag_cols, *mean_aggs)
    )


def compute_sensor_agreement(
    station_hours: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare each sensor's PM2.5 with its site's station over their overlapping hours.

    Both feeds are pre-aggregated to hourly means, and the hour is part of the join key.
    """

    def aggregate_hourly(
        df: DataFrame, time_col: str, output_col: str, *keys: str
    ) -> DataFrame:
        return (
            df.filter(F.col("pm25").isNotNull())
            .groupBy(hour_start(time_col).alias("clock_hour"), "site", *keys)
            .agg(F.avg("pm25").alias(output_col))
        )

    paired_df = aggregate_hourly(
        readings, "created_at", "sensor", "sensor_location"
    ).join(
        aggregate_hourly(station_hours, "measured_at", "station"),
        ["clock_hour", "site"],
    )
    n_hours = F.count("*")
    r = correlation("sensor", "station", MEAN_TOLERANCE)
    return paired_df.groupBy("site", "sensor_location").agg(
        n_hours.alias("n_hours"),
        F.avg("sensor").alias("sensor_mean"),
        F.avg("station").alias("station_mean"),
        F.avg(F.abs(F.col("sensor") - F.col("station"))).alias("mean_abs_diff"),
        F.when(n_hours >= MIN_PAIRS_FOR_CORRELATION, r).alias("r"),
    )
