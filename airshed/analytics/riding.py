"""Rider recommendations derived from hourly station data and sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.analytics.stations import with_time_parts
from airshed.functions import riding
from airshed.functions.numeric import round_for_comparison, percent
from airshed.operators.ranking import top_per_key


def score_hours(station_hours: DataFrame) -> DataFrame:
    """Compute the outing score and its coarse and fine advice bands for each hour with PM2.5."""
    score = riding.outing_score(F.col("pm25"), F.month("measured_at"))
    return (
        station_hours.filter(F.col("pm25").isNotNull())
        .select("site", "measured_at", "pm25", score.alias("score"))
        .withColumn("band", riding.classify_score(F.col("score")))
        .withColumn(
            "fine_band", riding.classify_score(F.col("score"), riding.FINE_ADVICE_BANDS)
        )
    )


def recommend_hourly_gear(silver_station_hours: DataFrame) -> DataFrame:
    """Recommend gear for each hourly row of the Silver station table."""
    advice = riding.recommend_gear(
        F.col("pm25"), F.col("no2"), F.col("rain_acc6h"), F.month("measured_at")
    )
    return silver_station_hours.select("site", "measured_at", advice.alias("advice"))


def compute_gear_frequency(station_hours: DataFrame) -> DataFrame:
    """Count the hours in which each gear guide item is needed, per site and month of year."""
    gear_conditions = riding.gear_guide_conditions()
    count_aggs = [
        F.count_if(condition).alias(gear) for gear, condition in gear_conditions.items()
    ]
    return (
        with_time_parts(station_hours)
        .groupBy("site", "month")
        .agg(F.count("*").alias("n_rows"), *count_aggs)
        .unpivot(["site", "month", "n_rows"], list(gear_conditions), "gear", "n_needed")
        .select("site", "month", "gear", "n_rows", "n_needed")
        .withColumn("pct_needed", percent("n_needed", "n_rows"))
    )


def build_home_cards(readings: DataFrame) -> DataFrame:
    """Build each site's home card (favourable flag, score and jacket) from its mean conditions."""
    aqi = round_for_comparison("aqi_mean")
    temperature = round_for_comparison("temp_mean")
    return (
        readings.groupBy("site")
        .agg(F.avg("aqi").alias("aqi_mean"), F.avg("temperature").alias("temp_mean"))
        .withColumn("favourable", riding.is_favourable(aqi, temperature))
        .withColumn("card_score", riding.card_score(F.col("favourable")))
        .withColumn("jacket", riding.recommend_jacket(temperature))
    )


def get_best_hours(station_hours: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top hours of day by mean score per site and season, earliest first on ties."""
    hourly_scores_df = (
        with_time_parts(score_hours(station_hours))
        .groupBy("site", "season", "hour")
        .agg(F.count("*").alias("n_rows"), F.avg("score").alias("mean_score"))
    )
    order_by = [round_for_comparison("mean_score").desc(), "hour"]
    return top_per_key(hourly_scores_df, ["site", "season"], order_by, top_n).select(
        "site", "season", "rank_no", "hour", "n_rows", "mean_score"
    )
