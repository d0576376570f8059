"""Queries that read and clean the raw feeds and audit the cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.cleaning import accounting, sensors, stations
from airshed.feeds import SENSOR, STATION
from airshed.operators.frames import repartition_for_parallelism
from airshed.operators.ranking import with_exclusive_prefix_sum
from airshed.queries.inputs import (
    clean_hours,
    load_clean_readings,
    load_main_station_hours,
    load_typed_readings,
)
from airshed.sources import sensor_files, sheet_files, text_files
from airshed.sources.tables import LANDED_FILES, SENSOR_READINGS, STATION_SHEETS


def _read_landed_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return repartition_for_parallelism(
        LANDED_FILES.read(spark, data_dir).filter(F.col("feed") == feed), "file_id"
    )


def sensor_file_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed sensor file for required columns and list any missing columns."""
    header_checks = sensor_files.check_headers(
        _read_landed_files(spark, data_dir, SENSOR)
    )
    return header_checks.select(
        "file_id", "file_name", "accepted", "missing_required", "missing_optional"
    )


def sensor_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted sensor files into raw polls with their source file and line number."""
    polls = sensor_files.read_polls(_read_landed_files(spark, data_dir, SENSOR))
    return polls.select("file_id", "line_no", "site", *sensor_files.FILE_COLUMNS)


def sheet_export_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement cell of the landed station sheets with its title, time and status."""
    return sheet_files.read_cells(_read_landed_files(spark, data_dir, STATION))


def sheet_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed station sheets into raw rows for either station cleaning pipeline.

    ``sheet_row_id`` increases with ``file_id`` and ``line_no``, so deduplication keeps the row from
    the earlier file.
    """
    files = _read_landed_files(spark, data_dir, STATION)
    split_numbers = with_exclusive_prefix_sum(
        files.select("file_id"), [F.col("file_id")], F.lit(1), "piece_no"
    )
    return text_files.parse_raw_rows(
        STATION, files.join(split_numbers, "file_id"), "file_id", "line_no"
    )


def sensor_light_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sensor polls for exploration, converting types and units without dropping rows."""
    return load_typed_readings(spark, data_dir)


def sensor_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, validated sensor readings, deduplicated by sensor and timestamp."""
    return load_clean_readings(spark, data_dir)


def sensor_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw polls dropped during cleaning, each with its rejection reason."""
    return sensors.get_rejected_polls(SENSOR_READINGS.read(spark, data_dir))


def sensor_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls that each cleaning step removes, nulls out or flags."""
    silver_df = sensors.add_sensor_features(load_clean_readings(spark, data_dir))
    return accounting.audit_poll_cleaning(
        SENSOR_READINGS.read(spark, data_dir), silver_df
    )


def station_light_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid hourly station rows for exploration, excluding those with implausible PM2.5."""
    return load_main_station_hours(spark, data_dir)


def station_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, clipped hourly main-station rows, deduplicated by site and timestamp."""
    return clean_hours(spark, data_dir)


def station_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing measures over time in the cleaned station data and list those filled."""
    return stations.interpolate_missing_measures(clean_hours(spark, data_dir))


def sheet_wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each sheet row to one row per station, nulling voided cells and clipping the rest."""
    return stations.unpivot_stations(STATION_SHEETS.read(spark, data_dir))


def station_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each step of the two-station cleaning pipeline removes or flags."""
    return accounting.audit_sheet_cleaning(STATION_SHEETS.read(spark, data_dir))


def station_clip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside physical limits for each affected instrument."""
    return accounting.count_clipped_values(STATION_SHEETS.read(spark, data_dir))


def station_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in each main measure per site after cleaning."""
    return accounting.profile_nulls(STATION_SHEETS.read(spark, data_dir))
