"""Queries that run a streaming or incremental job on the raw tables and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.plans.incremental import SensorSilver, StationDailyRollup
from airshed.plans.medallion import MedallionRun, trace_sites
from airshed.queries.inputs import feed_paths, read_raw_feeds
from airshed.sources.tables import SENSOR_READINGS, STATION_SHEETS
from airshed.storage.lake import Lake
from airshed.storage.tables import Workspace
from airshed.streaming.job import StreamJob
from airshed.streaming.landing import (
    ValidatedReadings,
    DeduplicatedReadings,
    land_feeds,
)
from airshed.streaming.rollups import HourlyMeans, SmokeAlerts
from airshed.streaming.sensors import CurrentConditions, StuckSensorAlerts

_NUM_INCREMENTS = 3


def _drain_stream(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(Lake.scratch(spark)).drain(feed_paths(data_dir)[job.feed])


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both raw feeds into Bronze and return the ingestion status per feed and date."""
    return land_feeds(Lake.scratch(spark), feed_paths(data_dir))


def stream_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds through the landing streams and return a per-site summary of each layer.

    Rows arrive in two batches, split by ID. Silver, Gold and the quality gate rerun after each.
    """
    lake = Lake.scratch(spark)
    raw_feeds = read_raw_feeds(spark, data_dir)
    with Workspace(spark, "inboxes") as workspace:
        source_dirs = {feed: workspace.place().path for feed in raw_feeds}
        for batch in zip(*map(_split_in_half, raw_feeds.values())):
            for source_dir, batch_df in zip(source_dirs.values(), batch):
                batch_df.write.mode("append").parquet(source_dir)
            land_feeds(lake, source_dirs)
            MedallionRun(lake, {}, boosting=None).execute()
    return trace_sites(lake)


def _split_in_half(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    row_id = raw[0]
    median_id = raw.agg(F.approx_percentile(row_id, 0.5)).first()[0] or 0
    return raw.filter(row_id <= median_id), raw.filter(row_id > median_id)


def stream_sensor_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls into a cleaned, typed table without deduplicating."""
    return _drain_stream(ValidatedReadings, spark, data_dir)


def stream_sensor_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls into a table of deduplicated readings."""
    readings = _drain_stream(DeduplicatedReadings, spark, data_dir)
    return readings.select("sensor_location", "created_at", "reading_id", "aqi", "pm25")


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls into hourly means per sensor, including late-arriving readings."""
    return _drain_stream(HourlyMeans, spark, data_dir)


def stream_frozen_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls and return an alert for each run of six identical AQI values."""
    return _drain_stream(StuckSensorAlerts, spark, data_dir)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls and return each sensor's latest reading with its classification."""
    return _drain_stream(CurrentConditions, spark, data_dir)


def stream_dry_season_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the station sheets and return an alert per site and smoky day of the burning season."""
    return _drain_stream(SmokeAlerts, spark, data_dir)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the polls into a Silver table in three increments, recomputing affected features."""
    table = SensorSilver(Lake.scratch(spark))
    table.catch_up(SENSOR_READINGS.read(spark, data_dir), _NUM_INCREMENTS)
    reading_cols = [
        "sensor_location",
        "created_at",
        "reading_id",
        "site",
        "aqi",
        "pm25",
    ]
    feature_cols = [
        "aqi_roll3h",
        "aqi_roll6h",
        "aqi_lag1h",
        "aqi_lag3h",
        "aqi_delta1h",
        "sensor_frozen",
    ]
    return table.read().select(*reading_cols, *feature_cols)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily station rollup from the station sheets in three increments."""
    table = StationDailyRollup(Lake.scratch(spark))
    table.catch_up(STATION_SHEETS.read(spark, data_dir), _NUM_INCREMENTS)
    return table.read()
