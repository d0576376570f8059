"""Queries for network health and agreement between the sensor and station feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import comparison, estimates, health
from airshed.cleaning.sensors import add_sensor_features
from airshed.operators.frames import round_float_columns
from airshed.queries.inputs import (
    clean_hours,
    load_clean_readings,
    load_main_station_hours,
    load_typed_readings,
)


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage, record count and reporting frequency of each sensor and station."""
    return health.build_inventory(
        load_clean_readings(spark, data_dir), clean_hours(spark, data_dir)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting readings per sensor and site in the raw feeds."""
    return health.count_duplicates(
        load_typed_readings(spark, data_dir), load_main_station_hours(spark, data_dir)
    )


def frozen_sensor_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor or station was stuck on a constant value."""
    return health.find_frozen_episodes(
        load_clean_readings(spark, data_dir), clean_hours(spark, data_dir)
    )


def sensor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly completeness and frozen-reading rate per sensor to find faulty devices."""
    return health.build_health_scorecard(
        add_sensor_features(load_clean_readings(spark, data_dir))
    )


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of sensors and sensor-hours collected per month."""
    return estimates.estimate_network_coverage(load_typed_readings(spark, data_dir))


def hourly_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the station and sensor diurnal profiles for each site."""
    return comparison.compare_diurnal_profiles(
        clean_hours(spark, data_dir), load_clean_readings(spark, data_dir)
    )


def cross_source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the feeds agree on the most and least polluted hours at each site with both."""
    hours = clean_hours(spark, data_dir)
    readings = load_clean_readings(spark, data_dir)
    concordance = comparison.compare_extreme_hours(hours, readings, ["site"])
    return round_float_columns(concordance.dropna(subset=["peak_concordant"]), 2)


def sensor_station_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor with its site's station over their overlapping hours."""
    hours = clean_hours(spark, data_dir)
    readings = load_clean_readings(spark, data_dir)
    return comparison.compute_sensor_agreement(hours, readings)
