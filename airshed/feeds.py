"""Sensor and station feed definitions: columns, units, physical limits and status values."""

from __future__ import annotations

from datetime import timedelta

from airshed.functions.numeric import UNLIMITED, Limits
from airshed.operators.series import SeriesSpec

SENSOR = "sensor"
STATION = "station"
FEEDS = (SENSOR, STATION)

# Community sensors are polled every minute or so; official stations report once an hour.
SENSOR_SERIES = SeriesSpec(("sensor_location",), "created_at", timedelta(days=1))
STATION_SERIES = SeriesSpec(("site",), "measured_at", timedelta(weeks=12))
STATION_PAIR_SERIES = SeriesSpec(
    ("site", "station"), "measured_at", timedelta(weeks=12)
)

SENSOR_REQUIRED = ["aqi", "pm25", "sensor_location", "created_at"]
SENSOR_OPTIONAL = ["aqi_category", "temperature", "humidity", "wind_speed"]

# Sentinel category for a poll whose lookup failed.
CATEGORY_NOT_FOUND = "não encontrado"

# Sensor columns that arrive as numbers, and the unit suffixes of those that arrive as strings.
SENSOR_NUMBERS = ("aqi", "pm25")
SENSOR_UNITS = {"temperature": "°C", "humidity": "%", "wind_speed": "km/h"}

# Valid ranges for sensor readings; out-of-range values are set to null.
SENSOR_LIMITS: dict[str, Limits] = {
    "aqi": (0, 500),
    "pm25": (0, 500),
    "temperature": (-10, 60),
    "humidity": (0, 100),
    "wind_speed": (0, 200),
}

# Sheet statuses that mark an hourly reading as valid or an individual value as invalid.
STATUS_OK = "Ok"
STATUS_INVALID = ("InVld", "Inv", "INVÁLIDO")

# Station measures in sheet column order, with the physical limits they are clipped to.
STATION_LIMITS: dict[str, Limits] = {
    "pm25": (0, 500),
    "pm10": (0, 600),
    "pts": (0, 1000),
    "wind_dir": UNLIMITED,
    "wind_speed": (0, 30),
    "temp": (5, 45),
    "rh": (0, 100),
    "press": (850, 950),
    "rad": (0, 1500),
    "rain": (0, 150),
    "so2": (0, 1000),
    "no": (0, 500),
    "no2": (0, 300),
    "nox": (0, 600),
    "o3": (0, 500),
    "co": (0, 20),
}

# Measures reported by each of a sheet's two stations. Station a is the site's main station.
STATION_MEASURES = {
    "a": tuple(STATION_LIMITS),
    "b": (
        "pm25",
        "pm10",
        "wind_dir",
        "wind_speed",
        "temp",
        "rh",
        "press",
        "rad",
        "rain",
    ),
}


def invalid_status_sql(status_col: str) -> str:
    """Build a SQL predicate that is true when a status column marks its value as invalid."""
    status_literals = ", ".join(f"'{status}'" for status in STATUS_INVALID)
    return f"{status_col} IN ({status_literals})"
