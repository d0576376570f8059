"""Input DataFrames shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.cleaning.sensors import clean_polls, type_polls
from airshed.cleaning.stations import clean_main_station, load_main_station
from airshed.sources.tables import FEED_TABLES, SENSOR_READINGS, STATION_SHEETS


def feed_paths(data_dir: str) -> dict[str, str]:
    """Return the path of each feed's raw table."""
    return {feed: table.path(data_dir) for feed, table in FEED_TABLES.items()}


def read_raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each feed's raw table."""
    return {feed: table.read(spark, data_dir) for feed, table in FEED_TABLES.items()}


def load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed, validated and deduplicated sensor readings."""
    return clean_polls(SENSOR_READINGS.read(spark, data_dir))


def clean_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed, clipped and deduplicated hourly rows for the main stations."""
    return clean_main_station(STATION_SHEETS.read(spark, data_dir))


def load_typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sensor polls with typed columns."""
    return type_polls(SENSOR_READINGS.read(spark, data_dir))


def load_main_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, plausible hourly rows for the main stations, without deduplicating."""
    return load_main_station(STATION_SHEETS.read(spark, data_dir))
