"""Approximate metrics with known error, using a single shuffle of small mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.analytics.pollutants import SUMMARY_MEASURES
from airshed.functions import ColumnOrName
from airshed.functions.calendar import hour_start, month_start
from airshed.operators.distribution import QUARTILES, estimate_quantiles

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_sensor_quartiles(
    readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate PM2.5 quartiles per sensor. The count, minimum and maximum are exact."""
    quartiles_df = estimate_quantiles(
        readings, ["sensor_location"], "pm25", QUARTILES, rank_error
    )
    return quartiles_df.withColumnsRenamed(
        {"minimum": "pm25_min", "maximum": "pm25_max"}
    )


def estimate_monthly_quantiles(
    station_hours: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate each measure's network-wide median and upper quartile per calendar month."""
    long_df = station_hours.withColumn(
        "month_start", month_start("measured_at")
    ).unpivot("month_start", list(SUMMARY_MEASURES), "measure", "value")
    quantiles = {"p50": 0.5, "p75": 0.75}
    return estimate_quantiles(
        long_df, ["month_start", "measure"], "value", quantiles, rank_error
    )


def estimate_network_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct sensors and sensor-hours per calendar month, with an exact row count."""

    def estimate_distinct(*columns: ColumnOrName) -> Column:
        sketch = F.hll_sketch_agg(F.xxhash64(*columns), _REGISTER_BITS)
        # An unmerged sketch's estimate depends on update order. A self-union makes it use only the
        # registers, so duplicates, row order and partitioning do not affect the result.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return (
        readings.dropna(subset=["created_at", "sensor_location"])
        .groupBy(month_start("created_at").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct("sensor_location").alias("n_sensors"),
            estimate_distinct("sensor_location", hour_start("created_at")).alias(
                "n_sensor_hours"
            ),
        )
    )
