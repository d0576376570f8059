"""Three cleaning profiles for the official stations' hourly sheets.

``clean_main_station``  valid station a readings, clipped and deduplicated; the input to Silver
``load_main_station``   minimal cleaning for exploration; drops rows with out-of-range PM2.5
``clean_station_pair``  both stations in long format, with each value checked against its status
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airshed.cleaning.layout import with_calendar
from airshed.feeds import (
    STATION_LIMITS,
    STATION_MEASURES,
    STATION_PAIR_SERIES,
    STATION_SERIES,
    STATUS_OK,
    invalid_status_sql,
)
from airshed.functions.calendar import season
from airshed.functions.numeric import UNLIMITED, Limits, clip, holds
from airshed.functions.parsing import (
    prevent_filter_pushdown,
    parse_number,
    parse_timestamp,
)
from airshed.functions.rolling import (
    FROZEN_WINDOW_SIZE,
    diff_from_previous,
    is_frozen,
    trailing_window,
    trend_columns,
)
from airshed.operators.ranking import first_per_key, top_per_key
from airshed.operators.series import (
    SeriesSpec,
    deduplicate_into_blocks,
    interpolate,
    with_lookback_columns,
)

ROLLING_WINDOW_SIZES = (3, 6, 24)
RAIN_WINDOW_SIZE = 6
FEATURE_LOOKBACK_ROWS = (
    max(*ROLLING_WINDOW_SIZES, RAIN_WINDOW_SIZE, FROZEN_WINDOW_SIZE) - 1
)

ALL_MEASURES = tuple(STATION_LIMITS)
SILVER_MEASURES = "pm25 pm10 temp rh rain no2 co o3 so2 wind_speed wind_dir".split()
MAIN_MEASURES = ("pm25", "temp", "rh", "rain", "no2", "co")

# Clipping limits for the exploratory profile. PM2.5 is not clipped: out-of-range rows are dropped.
LIGHT_LIMITS: dict[str, Limits] = {
    "pm10": UNLIMITED,
    "no2": (0, 300),
    "co": (0, 20),
    "o3": (0, 500),
    "so2": (0, 500),
    "rain": (0, math.inf),
}

_HOUR_COLUMNS = ("sheet_row_id", "site", "measured_at")


def is_main_station_valid() -> Column:
    """Return whether the main station's PM2.5 status is OK for a sheet row."""
    return F.col("a_pm25_status") == STATUS_OK


def _filter_valid_timestamps(sheets: DataFrame) -> DataFrame:
    """Keep rows with a parseable timestamp, which filters out header and summary rows."""
    parsed = sheets.withColumn(
        "measured_at", prevent_filter_pushdown(parse_timestamp("sheet_time"))
    )
    return parsed.filter(F.col("measured_at").isNotNull())


def _clip_measures(df: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    # Skip unbounded columns: aliasing a column to itself stops Spark from reusing downstream shuffles.
    bounded_cols = [
        name for name in df.columns if limits.get(name, UNLIMITED) != UNLIMITED
    ]
    return df.withColumns({name: clip(name, limits[name]) for name in bounded_cols})


def validate_main_station(sheets: DataFrame) -> DataFrame:
    """Parse and clip valid station a readings. Duplicates are kept, so this also runs on a stream."""
    measures = [parse_number(f"a_{name}").alias(name) for name in SILVER_MEASURES]
    parsed = _filter_valid_timestamps(sheets.filter(is_main_station_valid())).select(
        *_HOUR_COLUMNS, *measures
    )
    return _clip_measures(parsed, STATION_LIMITS)


def clean_main_station(sheets: DataFrame) -> DataFrame:
    """Validate and deduplicate station a readings, keeping the first to arrive per site and timestamp."""
    return first_per_key(
        validate_main_station(sheets), STATION_SERIES.instant, "sheet_row_id"
    )


def load_main_station(sheets: DataFrame) -> DataFrame:
    """Return valid station a readings with PM2.5 in the range [0, 500). Duplicates are kept."""
    low, high = STATION_LIMITS["pm25"]
    parsed = (
        _filter_valid_timestamps(sheets.filter(is_main_station_valid()))
        .withColumn("pm25", prevent_filter_pushdown(parse_number("a_pm25")))
        .filter((F.col("pm25") >= low) & (F.col("pm25") < high))
        .select(
            *_HOUR_COLUMNS,
            season(F.month("measured_at")).alias("season"),
            "pm25",
            *[parse_number(f"a_{name}").alias(name) for name in LIGHT_LIMITS],
        )
    )
    return _clip_measures(parsed, LIGHT_LIMITS)


def interpolate_missing_measures(
    readings: DataFrame, measures: Sequence[str] = MAIN_MEASURES
) -> DataFrame:
    """Interpolate missing measures in cleaned readings per site, and list them in ``imputed``."""
    measurements = readings.select("site", "measured_at", *measures)
    return interpolate(measurements, STATION_SERIES, measures, "imputed")


def _build_window_features(window: WindowSpec) -> dict[str, Column]:
    return {
        **trend_columns("pm25", window, ROLLING_WINDOW_SIZES),
        "rain_acc6h": F.sum("rain").over(trailing_window(window, RAIN_WINDOW_SIZE)),
    }


def add_station_features(readings: DataFrame) -> DataFrame:
    """Add the Silver calendar, rolling, rain and frozen-sensor columns to cleaned readings."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        return {
            **_build_window_features(window),
            "sensor_frozen": is_frozen("pm25", window).cast("int"),
        }

    features = with_lookback_columns(
        readings, STATION_SERIES, FEATURE_LOOKBACK_ROWS, build_features
    )
    return with_calendar(features, "measured_at", after=readings.columns)


def _get_stations_with_measure(measure: str) -> list[str]:
    return [
        station for station, measures in STATION_MEASURES.items() if measure in measures
    ]


def _get_station_value(measure: str) -> Column:
    """Return the measure's value for the row's station, or null if the station does not report it."""
    cases = [
        f"WHEN '{station}' THEN {station}_{measure}"
        for station in _get_stations_with_measure(measure)
    ]
    return F.expr(f"CASE station {' '.join(cases)} END")


def unpivot_stations_unclipped(
    sheets: DataFrame, measures: Sequence[str] = ALL_MEASURES
) -> DataFrame:
    """Unpivot each sheet row into one parsed row per station: always for b, and for a only if valid.

    Values marked invalid by their status column are set to null.
    """
    value_cols = [
        f"{station}_{measure}"
        for measure in measures
        for station in _get_stations_with_measure(measure)
    ]
    parsed_cols = {
        name: parse_number(name, unless=invalid_status_sql(f"{name}_status"))
        for name in value_cols
    }
    return (
        _filter_valid_timestamps(sheets)
        .withColumns({"a_is_valid": is_main_station_valid(), **parsed_cols})
        .select(*_HOUR_COLUMNS, "a_is_valid", *value_cols)
        .withColumn("station", F.explode(F.lit(list(STATION_MEASURES))))
        .filter((F.col("station") != "a") | F.col("a_is_valid"))
        .withColumns({measure: _get_station_value(measure) for measure in measures})
        .select("sheet_row_id", "site", "station", "measured_at", *measures)
    )


def unpivot_stations(
    sheets: DataFrame, measures: Sequence[str] = ALL_MEASURES
) -> DataFrame:
    """Unpivot the sheets to long format and clip to physical limits. Duplicates are kept."""
    return _clip_measures(unpivot_stations_unclipped(sheets, measures), STATION_LIMITS)


def _find_frozen_values(sheets: DataFrame, series: SeriesSpec) -> DataFrame:
    """Find the hours whose five preceding rows share one PM2.5 value, returned as ``stuck_at``.

    Duplicates count as rows, but only the last five rows of an hour can fall within the lookback,
    however many duplicates it has.
    """
    key_cols = series.instant
    lookback = FROZEN_WINDOW_SIZE - 1

    def build_frozen_value(window: WindowSpec) -> dict[str, Column]:
        previous_value, *earlier_values = (
            F.lag("pm25", offset).over(window) for offset in range(1, lookback + 1)
        )
        is_first_in_hour = F.lag("measured_at").over(window) < F.col("measured_at")
        is_stuck = reduce(
            and_,
            [value == previous_value for value in earlier_values],
            is_first_in_hour,
        )
        return {"stuck_at": F.when(is_stuck, previous_value)}

    readings = unpivot_stations(sheets, ["pm25"])
    if not series.few_copies:
        readings = top_per_key(readings, key_cols, [F.desc("sheet_row_id")], lookback)
    flagged = with_lookback_columns(
        readings, series, lookback, build_frozen_value, "sheet_row_id", few_copies=True
    )
    return flagged.filter(F.col("stuck_at").isNotNull()).select(*key_cols, "stuck_at")


def clean_station_pair(sheets: DataFrame) -> DataFrame:
    """Return deduplicated readings for both stations, with all sixteen measures and their features.

    The frozen flag counts duplicate rows, so it is computed separately from deduplication, using
    only PM2.5. The few candidate hours are then joined to the wide rows without reshuffling them.
    """

    def build_features(window: WindowSpec) -> dict[str, Column]:
        return {
            **_build_window_features(window),
            "temp_delta1h": diff_from_previous("temp", window),
        }

    series = STATION_PAIR_SERIES.measured_on(
        unpivot_stations(sheets, []), row_id="sheet_row_id"
    )
    readings = (
        deduplicate_into_blocks(
            unpivot_stations(sheets),
            series,
            "sheet_row_id",
            _find_frozen_values(sheets, series),
        )
        .withColumn(
            "sensor_frozen", holds(F.col("pm25") == F.col("stuck_at")).cast("int")
        )
        .drop("stuck_at")
    )
    features = with_lookback_columns(
        readings, series, FEATURE_LOOKBACK_ROWS, build_features
    )
    return with_calendar(features, "measured_at", after=readings.columns)
