"""Queries for the dashboard's sensor page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import estimates, sensors, views
from airshed.operators.frames import round_float_columns
from airshed.queries.inputs import load_clean_readings
from airshed.sources.tables import DASHBOARD_VIEWS


def sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics and the list of sensors for each site."""
    return sensors.summarize_sites(load_clean_readings(spark, data_dir))


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's record count and AQI and weather statistics, rounded to 2 decimals."""
    return round_float_columns(
        sensors.compare_sensors(load_clean_readings(spark, data_dir)), 2
    )


def sensor_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean AQI for all 24 hours of the day."""
    return sensors.compute_hourly_profile(load_clean_readings(spark, data_dir))


def sensor_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each sensor's daily mean AQI into arrays ordered by date."""
    return sensors.collect_daily_series(load_clean_readings(spark, data_dir))


def sensor_daily_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each site's sensors on a shared date axis so missing days do not shift a series."""
    return sensors.align_daily_series(load_clean_readings(spark, data_dir))


def sensor_aqi_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI box plot statistics per sensor: exact quartiles, whiskers and outliers."""
    return sensors.compute_aqi_box_stats_with_whiskers(
        load_clean_readings(spark, data_dir)
    )


def site_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily air quality and weather means across all sensors at each site."""
    return sensors.aggregate_site_days(load_clean_readings(spark, data_dir))


def daily_temperature_aqi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and linear fit of daily AQI against daily temperature per site."""
    return sensors.fit_temperature_trend(load_clean_readings(spark, data_dir))


def sensor_spatial_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's least and most polluted sensor, to show whether route choice matters."""
    return sensors.compute_spatial_spread(load_clean_readings(spark, data_dir))


def sensor_clock_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based rolling means and hourly change for sensors that poll irregularly."""
    return sensors.clock_window_features(load_clean_readings(spark, data_dir))


def sensor_view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for the sensors selected in each dashboard view."""
    dashboard_views = DASHBOARD_VIEWS.read(spark, data_dir)
    return views.compute_sensor_view_stats(
        dashboard_views, load_clean_readings(spark, data_dir)
    )


def approx_sensor_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's PM2.5 quartiles using a quantile sketch."""
    return estimates.estimate_sensor_quartiles(load_clean_readings(spark, data_dir))
