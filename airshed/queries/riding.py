"""Queries that derive rider recommendations from measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import riding
from airshed.cleaning.stations import add_station_features
from airshed.queries.inputs import clean_hours, load_clean_readings


def hourly_outing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outing score (0 to 100) and advice band for each measured hour."""
    return riding.score_hours(clean_hours(spark, data_dir))


def hourly_gear_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend riding gear for each measured hour."""
    return riding.recommend_hourly_gear(
        add_station_features(clean_hours(spark, data_dir))
    )


def gear_guide_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each gear guide item is needed, per site and month."""
    return riding.compute_gear_frequency(clean_hours(spark, data_dir))


def site_ride_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each site's home card: favourable-conditions flag, score and recommended jacket."""
    return riding.build_home_cards(load_clean_readings(spark, data_dir))


def best_ride_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best hours of the day to ride, per site and season."""
    return riding.get_best_hours(clean_hours(spark, data_dir))
