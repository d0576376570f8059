"""Network health metrics: coverage, duplicates, frozen values and faulty sensors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airshed.feeds import SENSOR, SENSOR_SERIES, STATION, STATION_SERIES
from airshed.functions.calendar import elapsed_micros, month_start
from airshed.functions.rolling import FROZEN_WINDOW_SIZE
from airshed.operators.distribution import summarize_value_counts, value_counts
from airshed.operators.series import (
    SeriesSpec,
    find_constant_runs,
    with_lookback_columns,
)

# Per-sensor thresholds on the fraction of readings with a non-null AQI and the fraction frozen.
MIN_COMPLETENESS_RATIO = 0.9
MAX_FROZEN_RATIO = 0.9


def _apply_to_both_feeds(
    readings: DataFrame,
    station_hours: DataFrame,
    transform: Callable[[DataFrame, SeriesSpec, str], DataFrame],
) -> DataFrame:
    """Union both feeds' ``transform(df, series, value_col)``, tagged by ``feed``, ``subject``."""

    def apply_to_feed(
        feed: str, df: DataFrame, series: SeriesSpec, value_col: str
    ) -> DataFrame:
        result_df = transform(df, series, value_col).withColumnRenamed(
            series.keys[0], "subject"
        )
        return result_df.select(F.lit(feed).alias("feed"), "*")

    sensor_df = apply_to_feed(SENSOR, readings, SENSOR_SERIES, "aqi")
    return sensor_df.unionByName(
        apply_to_feed(STATION, station_hours, STATION_SERIES, "pm25")
    )


def count_duplicates(readings: DataFrame, station_hours: DataFrame) -> DataFrame:
    """Count duplicate timestamps and PM2.5 conflicts per sensor and site in the light loads."""

    def count_feed_duplicates(df: DataFrame, series: SeriesSpec, _: str) -> DataFrame:
        n_rows, n_non_null = F.count("*"), F.count("pm25")
        has_conflict = (F.min("pm25") < F.max("pm25")) | n_non_null.between(
            1, n_rows - 1
        )
        return (
            df.groupBy(series.instant)
            .agg(n_rows.alias("copies"), has_conflict.alias("differ"))
            .dropna(subset=series.instant)
            .groupBy(*series.keys)
            .agg(
                F.sum("copies").alias("n_rows"),
                F.count("*").alias("n_keys"),
                F.sum(F.col("copies") - 1).alias("n_duplicates"),
                F.count_if("differ").alias("n_conflicts"),
            )
        )

    return _apply_to_both_feeds(readings, station_hours, count_feed_duplicates)


def find_frozen_episodes(
    readings: DataFrame, station_hours: DataFrame, min_rows: int = FROZEN_WINDOW_SIZE
) -> DataFrame:
    """Find runs of consecutive rows with a constant sensor AQI or station PM2.5."""

    def find_episodes(df: DataFrame, series: SeriesSpec, value_col: str) -> DataFrame:
        return find_constant_runs(df, series, value_col, min_rows)

    return _apply_to_both_feeds(
        readings, station_hours, find_episodes
    ).withColumnRenamed("value", "stuck_value")


def build_inventory(readings: DataFrame, station_hours: DataFrame) -> DataFrame:
    """Summarize row count, time range, days covered and gaps in seconds per sensor and station."""

    def count_gaps(df: DataFrame, series: SeriesSpec, _: str) -> DataFrame:
        def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
            return {"previous": F.lag(series.time).over(window)}

        is_new_day = ~F.to_date("previous").eqNullSafe(F.to_date(series.time))
        return value_counts(
            with_lookback_columns(
                df.select(series.instant), series, 1, build_lag_columns
            ),
            series.keys,
            (elapsed_micros(series.time) - elapsed_micros("previous")) / 1e6,
            F.min(series.time).alias("first_at"),
            F.max(series.time).alias("last_at"),
            F.count_if(is_new_day).alias("n_days"),
        )

    summary_df = summarize_value_counts(
        _apply_to_both_feeds(readings, station_hours, count_gaps),
        ["feed", "subject"],
        {"median_gap_s": 0.5},
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_days").alias("n_days"),
    )
    return summary_df.withColumnRenamed("maximum", "max_gap_s").select(
        "feed",
        "subject",
        "n_rows",
        "first_at",
        "last_at",
        "n_days",
        "median_gap_s",
        "max_gap_s",
    )


def build_health_scorecard(silver_readings: DataFrame) -> DataFrame:
    """Compute AQI completeness, frozen ratio and severity per sensor and calendar month."""
    severity = (
        F.when(F.col("aqi_filled_share") < MIN_COMPLETENESS_RATIO, "critical")
        .when(F.col("frozen_share") > MAX_FROZEN_RATIO, "warning")
        .otherwise("ok")
    )
    return (
        silver_readings.groupBy(
            "sensor_location", month_start("created_at").alias("month_start")
        )
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("aqi") / F.count("*")).alias("aqi_filled_share"),
            F.avg("sensor_frozen").alias("frozen_share"),
        )
        .withColumn("severity", severity)
    )
