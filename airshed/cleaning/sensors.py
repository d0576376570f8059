"""Cleaning of community sensor polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airshed.cleaning.layout import with_calendar
from airshed.feeds import (
    CATEGORY_NOT_FOUND,
    SENSOR_LIMITS,
    SENSOR_NUMBERS,
    SENSOR_SERIES,
    SENSOR_UNITS,
)
from airshed.functions.numeric import null_if_out_of_range, null_if_not_finite
from airshed.functions.parsing import (
    prevent_filter_pushdown,
    parse_number,
    parse_timestamp,
    strip_unit,
)
from airshed.functions.rolling import FROZEN_WINDOW_SIZE, is_frozen, trend_columns
from airshed.operators.joins import with_first_occurrence_id
from airshed.operators.ranking import first_per_key
from airshed.operators.series import SeriesSpec, with_lookback_columns

READING_SCHEMA = (
    "reading_id bigint, site string, sensor_location string, created_at timestamp_ntz, "
    "aqi double, pm25 double, aqi_category string, temperature double, humidity double, "
    "wind_speed double"
)
READING_COLUMNS = [field.split()[0] for field in READING_SCHEMA.split(", ")]

ROLLING_WINDOW_SIZES = (3, 6)

# Number of preceding rows needed to compute a reading's features.
FEATURE_LOOKBACK_ROWS = max(*ROLLING_WINDOW_SIZES, FROZEN_WINDOW_SIZE) - 1


def lookup_failed() -> Column:
    """Return whether a poll's category is the collector's sentinel for a failed lookup."""
    return F.col("aqi_category").eqNullSafe(CATEGORY_NOT_FOUND)


def _parse_weather(polls: DataFrame) -> DataFrame:
    stripped_cols = {
        name: strip_unit(name, unit) for name, unit in SENSOR_UNITS.items()
    }
    return polls.withColumns(stripped_cols).withColumns(
        {name: parse_number(name) for name in stripped_cols}
    )


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse the timestamp and weather strings of each poll, leaving other values unchanged."""
    parsed = polls.select(READING_COLUMNS).withColumn(
        "created_at", parse_timestamp("created_at")
    )
    return _parse_weather(parsed)


def type_polls(polls: DataFrame) -> DataFrame:
    """Parse polls for exploratory analysis, nulling out non-finite numbers and keeping all rows."""
    return parse_polls(polls).withColumns(
        {name: null_if_not_finite(name) for name in SENSOR_NUMBERS}
    )


def validate_polls(polls: DataFrame) -> DataFrame:
    """Drop invalid polls and null out values that are out of range.

    A valid poll has a parseable timestamp, a sensor location and a successful lookup. Validation
    is stateless, so it runs unchanged on a stream. Duplicates are kept.
    """
    return (
        polls.select(READING_COLUMNS)
        .filter(F.col("sensor_location").isNotNull() & ~lookup_failed())
        .withColumn(
            "created_at", prevent_filter_pushdown(parse_timestamp("created_at"))
        )
        .filter(F.col("created_at").isNotNull())
        .transform(_parse_weather)
        .withColumns(
            {
                name: null_if_out_of_range(name, limits)
                for name, limits in SENSOR_LIMITS.items()
            }
        )
    )


def get_polled_days(polls: DataFrame) -> DataFrame:
    """Return each ``sensor_location`` and ``reading_date`` that ``validate_polls`` may emit rows for.

    Only the distinct dates are parsed, so a day is listed even if none of its timestamps is valid.
    """
    date_prefix = F.substring(F.col("created_at").cast("string"), 1, len("YYYY-MM-DD"))
    midnight = parse_timestamp(F.concat("reading_date", F.lit(" 00:00:00")))
    return (
        polls.filter(F.col("sensor_location").isNotNull() & ~lookup_failed())
        .select("sensor_location", date_prefix.alias("reading_date"))
        .distinct()
        .withColumn("reading_date", prevent_filter_pushdown(F.to_date(midnight)))
        .filter(F.col("reading_date").isNotNull())
    )


def clean_polls(polls: DataFrame, series: SeriesSpec = SENSOR_SERIES) -> DataFrame:
    """Validate and deduplicate polls, keeping the first to arrive per sensor and timestamp."""
    return first_per_key(validate_polls(polls), series.instant, "reading_id")


def add_sensor_features(
    readings: DataFrame, series: SeriesSpec = SENSOR_SERIES
) -> DataFrame:
    """Add the Silver calendar, rolling, lag and frozen-sensor columns to cleaned readings."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        return {
            **trend_columns("aqi", window, ROLLING_WINDOW_SIZES),
            "sensor_frozen": is_frozen("aqi", window).cast("int"),
        }

    features = with_lookback_columns(
        readings, series, FEATURE_LOOKBACK_ROWS, build_features
    )
    return with_calendar(features, series.time, after=readings.columns)


def get_rejected_polls(polls: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_polls`` drops, each with the first ``reason`` that applies.

    For duplicates, ``kept_reading_id`` identifies the reading that was retained.
    """
    validation_error = (
        F.when(F.col("instant").isNull(), "bad_time")
        .when(lookup_failed(), "not_found")
        .when(F.col("sensor_location").isNull(), "no_sensor")
    )
    raw_cols = ["reading_id", "site", "sensor_location", "created_at"]
    flagged = polls.withColumn(
        "instant", prevent_filter_pushdown(parse_timestamp("created_at"))
    ).select(
        *raw_cols,
        validation_error.alias("fault"),
        F.when(validation_error.isNull(), F.col("instant")).alias("instant"),
    )
    reason = F.coalesce(
        "fault", F.when(F.col("kept_reading_id").isNotNull(), "duplicate")
    )
    return (
        with_first_occurrence_id(
            flagged, ["instant", "sensor_location"], "reading_id", "kept_reading_id"
        )
        .select(*raw_cols, reason.alias("reason"), "kept_reading_id")
        .filter(F.col("reason").isNotNull())
    )
