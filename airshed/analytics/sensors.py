"""Community sensor metrics.

Readings from the light load may have a null timestamp or sensor name. Such rows are excluded only
from metrics grouped by the missing column.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.feeds import SENSOR_SERIES
from airshed.functions.calendar import HOURS, day_label
from airshed.functions.numeric import percent
from airshed.functions.statistics import (
    MEAN_TOLERANCE,
    correlation,
    highest_by,
    lowest_by,
    trend_line,
)
from airshed.operators.distribution import (
    QUARTILES,
    summarize_value_counts,
    value_counts,
)
from airshed.operators.frames import densify_axis
from airshed.operators.joins import salted_join
from airshed.operators.series import LaggedAggregate, with_lagged_aggregates

# Output column -> source column for the means reported alongside AQI.
SECONDARY_MEAN_COLUMNS = {
    "pm25_mean": "pm25",
    "temp_mean": "temperature",
    "rh_mean": "humidity",
}

# Box plot whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

_HOUR = timedelta(hours=1)


def _secondary_mean_aggs() -> list[Column]:
    return [
        F.avg(source_col).alias(name)
        for name, source_col in SECONDARY_MEAN_COLUMNS.items()
    ]


def _drop_null_sensors(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("sensor_location").isNotNull())


def _drop_null_timestamps(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("created_at").isNotNull())


def _collect_sensors() -> Column:
    return F.sort_array(F.collect_set("sensor_location")).alias("sensors")


def compute_hourly_partials(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates by site, sensor and hour of day, for use with ``roll_up``."""
    return readings.groupBy(
        "site", "sensor_location", F.hour("created_at").alias("hour")
    ).agg(
        F.count("*").alias("n_rows"),
        F.max("aqi").alias("aqi_max"),
        *[F.sum(name).alias(f"{name}_sum") for name in ("aqi", "pm25")],
        *[F.count(name).alias(f"{name}_n") for name in ("aqi", "pm25")],
    )


def roll_up(partials_df: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``compute_hourly_partials`` by ``keys`` into counts, means, max AQI and sensors."""
    return partials_df.groupBy(*keys).agg(
        F.sum("n_rows").alias("total"),
        F.sum("aqi_n").alias("records"),
        F.try_divide(F.sum("aqi_sum"), F.sum("aqi_n")).alias("aqi_mean"),
        F.max("aqi_max").alias("aqi_max"),
        F.try_divide(F.sum("pm25_sum"), F.sum("pm25_n")).alias("pm25_mean"),
        _collect_sensors(),
    )


def summarize_sites(readings: DataFrame) -> DataFrame:
    """Summarize row count, AQI (with exact median), weather and sensors per site in one pass."""
    partial_aggs = [
        agg
        for name in SECONDARY_MEAN_COLUMNS.values()
        for agg in (F.sum(name).alias(f"{name}_sum"), F.count(name).alias(f"{name}_n"))
    ]
    mean_aggs = [
        F.try_divide(F.sum(f"{source_col}_sum"), F.sum(f"{source_col}_n")).alias(name)
        for name, source_col in SECONDARY_MEAN_COLUMNS.items()
    ]
    counts_df = value_counts(
        readings, ["site", "sensor_location"], "aqi", *partial_aggs
    )
    return summarize_value_counts(
        counts_df, ["site"], {"aqi_p50": 0.5}, *mean_aggs, _collect_sensors()
    ).select(
        "site",
        F.col("n_rows").alias("total"),
        F.col("mean").alias("aqi_mean"),
        F.col("maximum").alias("aqi_max"),
        "aqi_p50",
        *SECONDARY_MEAN_COLUMNS,
        "sensors",
    )


def compare_sensors(readings: DataFrame) -> DataFrame:
    """Compute AQI summary statistics and mean PM2.5, temperature and humidity per sensor."""
    return (
        _drop_null_sensors(readings)
        .groupBy("sensor_location")
        .agg(
            F.count("aqi").alias("records"),
            F.avg("aqi").alias("aqi_mean"),
            F.max("aqi").alias("aqi_max"),
            F.stddev_samp("aqi").alias("aqi_std"),
            *_secondary_mean_aggs(),
        )
    )


def compute_hourly_profile(readings: DataFrame, fill: bool = True) -> DataFrame:
    """Compute mean AQI per sensor and hour of day. With ``fill``, zero-fill missing hours."""
    hourly_df = (
        _drop_null_timestamps(_drop_null_sensors(readings))
        .groupBy("sensor_location", F.hour("created_at").alias("hour"))
        .agg(F.count("*").alias("n_rows"), F.avg("aqi").alias("aqi_mean"))
    )
    if not fill:
        return hourly_df
    return densify_axis(
        hourly_df, ["sensor_location"], "hour", HOURS, {"n_rows": 0, "aqi_mean": 0.0}
    )


def compute_daily_aqi(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute mean AQI per sensor, date and any ``extra_keys``, omitting dates without rows."""
    return (
        _drop_null_timestamps(_drop_null_sensors(readings))
        .groupBy(
            *extra_keys,
            "sensor_location",
            F.to_date("created_at").alias("reading_date"),
        )
        .agg(F.avg("aqi").alias("aqi_mean"))
    )


def collect_daily_series(readings: DataFrame) -> DataFrame:
    """Collect each sensor's daily mean AQI into date-ordered arrays with one entry per day."""
    sorted_days = F.sort_array(F.collect_list(F.struct("reading_date", "aqi_mean")))
    return (
        compute_daily_aqi(readings)
        .groupBy("sensor_location")
        .agg(sorted_days.alias("days"))
        .select(
            "sensor_location",
            F.size("days").alias("n_days"),
            F.col("days.reading_date").alias("dates"),
            F.col("days.aqi_mean").alias("aqi_means"),
        )
    )


def align_daily_series(readings: DataFrame) -> DataFrame:
    """Align each sensor's daily mean AQI to its site's dates, with nulls for missing days.

    Site dates and sensor means are collected into arrays bounded by the number of days, so the
    join matches one row per sensor and the sensor-by-date grid is only exploded afterwards.
    """
    sensor_series_df = (
        compute_daily_aqi(readings, "site")
        .groupBy("site", "sensor_location")
        .agg(F.collect_list(F.struct("reading_date", "aqi_mean")).alias("days"))
    )
    site_dates_df = (
        sensor_series_df.select("site", F.inline("days"))
        .groupBy("site")
        .agg(F.collect_set("reading_date").alias("axis"))
    )
    dates = F.array_union("days.reading_date", "axis").alias("reading_date")
    return (
        salted_join(
            sensor_series_df, site_dates_df, ["site"], spread_by="sensor_location"
        )
        .select(
            "site", "sensor_location", dates, F.col("days.aqi_mean").alias("aqi_mean")
        )
        .select(
            "site",
            "sensor_location",
            F.inline(F.arrays_zip("reading_date", "aqi_mean")),
        )
        .select(
            "site",
            "reading_date",
            "sensor_location",
            day_label("reading_date").alias("date_label"),
            "aqi_mean",
        )
    )


def compute_aqi_box_stats(readings: DataFrame) -> DataFrame:
    """Compute the five-number summary and mean of AQI per sensor, with exact quartiles."""
    counts_df = value_counts(_drop_null_sensors(readings), ["sensor_location"], "aqi")
    return summarize_value_counts(counts_df, ["sensor_location"], QUARTILES).select(
        "sensor_location",
        "n_values",
        F.col("minimum").alias("aqi_min"),
        *QUARTILES,
        F.col("maximum").alias("aqi_max"),
        F.col("mean").alias("aqi_mean"),
    )


def compute_aqi_box_stats_with_whiskers(readings: DataFrame) -> DataFrame:
    """Extend ``compute_aqi_box_stats`` with Tukey whiskers and an outlier count."""
    box_stats_df = compute_aqi_box_stats(readings)
    counts_df = value_counts(_drop_null_sensors(readings), ["sensor_location"], "aqi")
    value = F.col("value")
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return (
        salted_join(counts_df, box_stats_df, ["sensor_location"], spread_by="value")
        .groupBy(box_stats_df.columns)
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(~is_inlier, F.col("n")).otherwise(0)).alias("n_outliers"),
        )
    )


def aggregate_site_days(readings: DataFrame) -> DataFrame:
    """Compute daily air quality and weather means across all readings of each site."""
    return (
        _drop_null_timestamps(readings)
        .groupBy("site", F.to_date("created_at").alias("reading_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("aqi").alias("aqi_mean"),
            *_secondary_mean_aggs(),
        )
    )


def fit_temperature_trend(readings: DataFrame) -> DataFrame:
    """Regress daily mean AQI on daily mean temperature per site, using days that have both."""
    is_complete = F.col("temp_mean").isNotNull() & F.col("aqi_mean").isNotNull()
    temp, aqi = (F.when(is_complete, F.col(name)) for name in ("temp_mean", "aqi_mean"))
    return (
        aggregate_site_days(readings)
        .groupBy("site")
        .agg(
            F.count_if(is_complete).alias("n_days"),
            correlation(temp, aqi, MEAN_TOLERANCE).alias("r"),
            *trend_line(temp, aqi, MEAN_TOLERANCE),
        )
    )


def compute_spatial_spread(readings: DataFrame) -> DataFrame:
    """Find each site's best and worst sensors by mean AQI, and the gap as a percent of the best."""
    sensor_stats = F.struct("sensor_location", "aqi_mean")
    best_aqi = F.col("best.aqi_mean")
    worst_aqi = F.col("worst.aqi_mean")
    return (
        _drop_null_sensors(readings)
        .filter(F.col("aqi").isNotNull())
        .groupBy("site", "sensor_location")
        .agg(F.avg("aqi").alias("aqi_mean"))
        .groupBy("site")
        .agg(
            F.count("*").alias("n_sensors"),
            lowest_by(sensor_stats, "aqi_mean").alias("best"),
            highest_by(sensor_stats, "aqi_mean").alias("worst"),
        )
        .select(
            "site",
            "n_sensors",
            F.col("best.sensor_location").alias("best_sensor"),
            F.col("worst.sensor_location").alias("worst_sensor"),
            best_aqi.alias("best_aqi"),
            worst_aqi.alias("worst_aqi"),
            percent(worst_aqi - best_aqi, best_aqi).alias("pct_worse"),
        )
    )


def clock_window_features(readings: DataFrame) -> DataFrame:
    """Compute 3- and 6-hour rolling means and the hourly change of AQI over time-based windows.

    Spark re-aggregates a sliding window frame for every row, which is quadratic for high-frequency
    sensors. Subtracting two cumulative sums gives the same result in linear time.
    """
    aqi = F.col("aqi")
    created_at = F.col("created_at")
    sum_inputs = {"sum": aqi, "n": aqi.isNotNull().cast("bigint")}
    lagged_aggs = {
        f"{name}_{hours}": LaggedAggregate(F.sum, value, hours * _HOUR)
        for name, value in sum_inputs.items()
        for hours in (0, 3, 6)
    }
    lagged_aggs["latest"] = LaggedAggregate(F.max, F.struct(created_at, aqi), _HOUR)

    def rolling_sum(name: str, hours: int) -> Column:
        return F.col(f"{name}_0") - F.zeroifnull(f"{name}_{hours}")

    series_df = readings.select("sensor_location", created_at, aqi)
    aqi_1h_ago = F.when(
        F.col("latest.created_at") > created_at - F.lit(2 * _HOUR), F.col("latest.aqi")
    )
    return with_lagged_aggregates(series_df, SENSOR_SERIES, lagged_aggs).select(
        *series_df.columns,
        rolling_sum("n", 3).alias("n_values_3h"),
        F.try_divide(rolling_sum("sum", 3), rolling_sum("n", 3)).alias("aqi_mean_3h"),
        F.try_divide(rolling_sum("sum", 6), rolling_sum("n", 6)).alias("aqi_mean_6h"),
        aqi_1h_ago.alias("aqi_1h_ago"),
        (aqi - aqi_1h_ago).alias("aqi_change_1h"),
    )
