"""Streaming jobs that maintain per-period aggregates: hourly sensor means, daily smoke alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airshed.cleaning.sensors import validate_polls
from airshed.cleaning.stations import validate_main_station
from airshed.feeds import SENSOR, SENSOR_SERIES, STATION, STATION_SERIES
from airshed.functions.calendar import hour_start, in_dry_season
from airshed.functions.riding import PM25_SMOKE
from airshed.plans.incremental import Rollup
from airshed.storage.increments import Partitioning
from airshed.storage.lake import Lake
from airshed.streaming.job import StreamJob, foreach_increment


class RollupStream(Rollup, StreamJob):
    """A rollup that applies each streaming micro-batch as an increment."""

    def __init__(self, lake: Lake) -> None:
        StreamJob.__init__(self, lake)
        Rollup.__init__(self, self.folder)

    def sink(self, raw_df: DataFrame) -> DataStreamWriter:
        return foreach_increment(raw_df, self.apply)


class HourlyMeans(RollupStream):
    """Maintains mean AQI and PM2.5 per sensor and hour. Late readings update their event hour."""

    name = "hourly_means"
    feed = SENSOR
    series = SENSOR_SERIES
    row_id = "reading_id"
    period = "hour_start"
    partition_by = Partitioning.by_day
    schema = (
        "sensor_location string, hour_start timestamp_ntz, n_rows bigint, aqi_mean double, "
        "pm25_mean double"
    )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return validate_polls(raw_df).select(
            self.row_id, *self.series.instant, "aqi", "pm25"
        )

    def period_of(self, time_col: str) -> Column:
        return hour_start(time_col)

    def summarise(self, df: DataFrame) -> DataFrame:
        return df.groupBy(
            "sensor_location", hour_start("created_at").alias(self.period)
        ).agg(
            F.count("*").alias("n_rows"),
            F.avg("aqi").alias("aqi_mean"),
            F.avg("pm25").alias("pm25_mean"),
        )


class SmokeAlerts(RollupStream):
    """Maintains one alert per site and burning-season day with hourly PM2.5 over ``PM25_SMOKE``."""

    name = "smoke_alerts"
    feed = STATION
    series = STATION_SERIES
    row_id = "sheet_row_id"
    period = "alert_date"
    schema = (
        "site string, alert_date date, n_hours bigint, first_at timestamp_ntz, "
        "last_at timestamp_ntz, pm25_max double"
    )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        dry_season_df = validate_main_station(raw_df).filter(
            in_dry_season(F.month("measured_at"))
        )
        return dry_season_df.select(self.row_id, *self.series.instant, "pm25")

    def period_of(self, time_col: str) -> Column:
        return F.to_date(time_col)

    def summarise(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col("pm25") > PM25_SMOKE)
            .groupBy("site", F.to_date("measured_at").alias(self.period))
            .agg(
                F.count("*").alias("n_hours"),
                F.min("measured_at").alias("first_at"),
                F.max("measured_at").alias("last_at"),
                F.max("pm25").alias("pm25_max"),
            )
        )
