"""The raw input tables and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from airshed.feeds import SENSOR, STATION, STATION_MEASURES
from airshed.sources.sizing import tune_task_sizes


@dataclass(frozen=True)
class Table:
    """A raw table, stored under the data directory as a ``<name>.parquet`` file or directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema to avoid a schema inference job."""
        tune_task_sizes(spark, self.path(data_dir))
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SHEET_CELLS = [
    f"{station}_{measure}{suffix}"
    for station, measures in STATION_MEASURES.items()
    for measure in measures
    for suffix in ("", "_status")
]

SENSOR_READINGS = Table(
    "sensor_readings",
    _schema(
        reading_id=LongType(),
        landed_at=TimestampNTZType(),
        site=StringType(),
        created_at=StringType(),
        sensor_location=StringType(),
        aqi=DoubleType(),
        pm25=DoubleType(),
        aqi_category=StringType(),
        temperature=StringType(),
        humidity=StringType(),
        wind_speed=StringType(),
    ),
)

STATION_SHEETS = Table(
    "station_sheets",
    _schema(
        sheet_row_id=LongType(),
        landed_at=TimestampNTZType(),
        site=StringType(),
        sheet_time=StringType(),
        **dict.fromkeys(SHEET_CELLS, StringType()),
    ),
)

LANDED_FILES = Table(
    "landed_files",
    _schema(
        file_id=LongType(),
        landed_at=TimestampNTZType(),
        feed=StringType(),
        site=StringType(),
        file_name=StringType(),
        modified_at=TimestampNTZType(),
        file_text=StringType(),
    ),
)

RIDE_SCENARIOS = Table(
    "ride_scenarios",
    _schema(
        scenario_id=LongType(),
        requested_at=TimestampNTZType(),
        hour_of_day=IntegerType(),
        month_no=IntegerType(),
        pm25_last=DoubleType(),
        rain_6h=DoubleType(),
        no2=DoubleType(),
        co=DoubleType(),
    ),
)

DASHBOARD_VIEWS = Table(
    "dashboard_views",
    _schema(
        view_id=LongType(),
        site=StringType(),
        chosen_months=ArrayType(IntegerType()),
        chosen_sensors=ArrayType(StringType()),
    ),
)

QUALITY_RULES = Table(
    "quality_rules",
    _schema(
        rule_id=LongType(),
        feed=StringType(),
        rule_kind=StringType(),
        checked_column=StringType(),
        key_columns=ArrayType(StringType()),
        low_limit=DoubleType(),
        high_limit=DoubleType(),
        is_critical=BooleanType(),
    ),
)

FEED_TABLES = {SENSOR: SENSOR_READINGS, STATION: STATION_SHEETS}

ALL_TABLES = (
    *FEED_TABLES.values(),
    LANDED_FILES,
    RIDE_SCENARIOS,
    DASHBOARD_VIEWS,
    QUALITY_RULES,
)
