"""Queries for the dashboard's station page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import estimates, pollutants, stations, views
from airshed.operators.frames import round_float_columns
from airshed.queries.inputs import clean_hours, load_main_station_hours
from airshed.sources.tables import DASHBOARD_VIEWS


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5 summary metrics for each site's main station."""
    return stations.summarize_sites(clean_hours(spark, data_dir))


def monthly_pm25_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, upper quartile and peak PM2.5 per site and calendar month."""
    return stations.compute_monthly_profile(clean_hours(spark, data_dir))


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diurnal PM2.5 profile per site over the whole year."""
    return stations.compute_diurnal_profile(clean_hours(spark, data_dir))


def seasonal_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diurnal PM2.5 profile per site and season."""
    return stations.compute_diurnal_profile(clean_hours(spark, data_dir), "season")


def hour_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full hour-by-month grid of mean PM2.5 per site."""
    return stations.build_heatmap(clean_hours(spark, data_dir))


def monthly_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of hours exceeding the health guideline, per site and month."""
    return stations.compute_exceedance_rates(clean_hours(spark, data_dir))


def rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 per site for dry days and days with light, moderate or heavy rain."""
    return stations.compute_pm25_by_rain_class(clean_hours(spark, data_dir))


def site_key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's seasonal variation, rain effect and dry-season evening exceedances."""
    return stations.compute_key_findings(clean_hours(spark, data_dir))


def seasonal_pm25_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a network-wide PM2.5 histogram per season, with 40 fixed bins."""
    return pollutants.compute_fixed_range_histogram(clean_hours(spark, data_dir))


def seasonal_auto_range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a network-wide PM2.5 histogram per season, with 30 bins over the season's range."""
    return pollutants.compute_auto_range_histogram(clean_hours(spark, data_dir))


def pollutant_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among four pollutants and rainfall for each site."""
    return pollutants.compute_correlations(clean_hours(spark, data_dir))


def pollutant_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide descriptive statistics for six measures, rounded to 2 decimals."""
    return round_float_columns(
        pollutants.describe_measures(clean_hours(spark, data_dir)), 2
    )


def seasonal_no2_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a network-wide linear regression of PM2.5 on NO2 for each season."""
    return pollutants.fit_no2_trend(clean_hours(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 800 station hours for the scatter plot."""
    return pollutants.sample_scatter_points(load_main_station_hours(spark, data_dir))


def seasonal_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly sample 200 hours per season so short seasons are equally represented."""
    return pollutants.sample_scatter_points(
        load_main_station_hours(spark, data_dir), 200, per_season=True
    )


def station_view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for the site and months selected in each dashboard view."""
    dashboard_views = DASHBOARD_VIEWS.read(spark, data_dir)
    return views.compute_station_view_stats(
        dashboard_views, load_main_station_hours(spark, data_dir)
    )


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network-wide median and upper quartile of six measures per calendar month."""
    return estimates.estimate_monthly_quantiles(clean_hours(spark, data_dir))
