"""Forecast PM2.5 several hours ahead using only data available at issue time.

PM2.5 concentrations are skewed and change multiplicatively, so a linear model is fitted on the log
scale. It trains in a single pass and predicts the typical concentration rather than a mean inflated
by rare peaks.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airshed.feeds import STATION_LIMITS, STATION_SERIES
from airshed.functions.calendar import (
    HOURS,
    encode_cyclical,
    in_dry_season,
    timestamp_ntz_literal,
)
from airshed.functions.numeric import clip
from airshed.functions.rolling import trailing_window
from airshed.operators.series import with_lookback_columns
from airshed.storage.tables import materialise

HORIZON = timedelta(hours=6)

_CASE_COLUMNS = ["site", "issued_at", "target_at", "pm25_now", "pm25_actual"]
_ROWS_PER_DAY = len(HOURS)

# The daily cycle has morning and evening peaks, which a single harmonic cannot capture.
_HARMONICS = (1, 2, 3)


def build_forecast_cases(
    hourly_df: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build an example for each site and hour with PM2.5 readings then and ``horizon`` later."""

    def build_lookback_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "level_3": F.avg("level").over(trailing_window(window, 3)),
            "level_day": F.avg("level").over(trailing_window(window, _ROWS_PER_DAY)),
            "wetness": F.log1p(
                F.coalesce(F.sum("rain").over(trailing_window(window, 6)), F.lit(0.0))
            ),
        }

    measurements_df = hourly_df.select(
        "site", "measured_at", "pm25", "rain", F.log1p("pm25").alias("level")
    )
    has_pm25 = F.col("pm25").isNotNull()
    features_df = (
        with_lookback_columns(
            measurements_df, STATION_SERIES, _ROWS_PER_DAY - 1, build_lookback_features
        )
        .filter(has_pm25)
        .drop("rain")
        .withColumnsRenamed({"measured_at": "issued_at", "pm25": "pm25_now"})
    )
    labels_df = measurements_df.filter(has_pm25).select(
        "site",
        (F.col("measured_at") - F.lit(horizon)).alias("issued_at"),
        F.col("measured_at").alias("target_at"),
        F.col("pm25").alias("pm25_actual"),
    )
    calendar_features = {"is_dry": in_dry_season(F.month("target_at")).cast("int")}
    for harmonic in _HARMONICS:
        calendar_features |= encode_cyclical(
            f"hour{harmonic}", F.hour("target_at") * harmonic, len(HOURS)
        )
    return features_df.join(labels_df, ["issued_at", "site"]).withColumns(
        calendar_features
    )


def forecast_after_cutoff(
    hourly_df: DataFrame, cutoff: datetime | None, horizon: timedelta = HORIZON
) -> DataFrame:
    """Train on examples whose label is known by ``cutoff`` and forecast those issued after it."""
    examples_df = materialise(
        build_forecast_cases(hourly_df, horizon), "forecast-cases"
    )
    train_df = examples_df.filter(F.col("target_at") <= timestamp_ntz_literal(cutoff))
    test_df = examples_df.filter(F.col("issued_at") > timestamp_ntz_literal(cutoff))
    if train_df.isEmpty():
        return train_df.select(
            *_CASE_COLUMNS, F.lit(None).cast("double").alias("pm25_pred")
        )

    input_cols = [name for name in examples_df.columns if name not in _CASE_COLUMNS]
    stages = [
        VectorAssembler(inputCols=input_cols, outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-3),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.log1p("pm25_actual"))
    )
    return (
        model.transform(test_df)
        .select(*_CASE_COLUMNS, F.expm1("prediction").alias("pm25_pred"))
        .withColumn("pm25_pred", clip("pm25_pred", STATION_LIMITS["pm25"]))
    )
