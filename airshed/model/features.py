"""Feature engineering and train/test splits for the PM2.5 model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airshed.feeds import STATION_SERIES
from airshed.functions.calendar import (
    HOURS,
    MONTHS,
    encode_cyclical,
    hour_start,
    in_dry_season,
    timestamp_ntz_literal,
)
from airshed.functions.rolling import trailing_window
from airshed.operators.distribution import add_cumulative_counts, value_at, value_counts
from airshed.operators.joins import with_series_mean
from airshed.operators.ranking import SEED
from airshed.operators.series import SeriesSpec, WindowColumns, with_lookback_columns

# Columns of the cleaned hourly station data used to build features.
MEASUREMENT_COLUMNS = ["site", "measured_at", "pm25", "rain", "no2", "co"]

TARGET = "pm25"
FEATURES = [
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "is_dry",
    "pm25_lag1",
    "pm25_lag3",
    "pm25_roll3",
    "rain_acc6",
    "no2",
    "co",
]

# Optional features: networks without these analysers can omit the columns and train without them.
GASES = ("no2", "co")

TRAIN, TEST = "train", "test"

# One in every HOLDOUT_MODULUS rows is held out for testing.
HOLDOUT_MODULUS = 5

# Number of preceding rows needed to compute a row's features.
_LOOKBACK_ROWS = 5


def time_features(hour: Column, month: Column) -> dict[str, Column]:
    """Return the cyclical hour and month encodings and the dry-season flag."""
    return {
        **encode_cyclical("hour", hour, len(HOURS)),
        **encode_cyclical("month", month, len(MONTHS)),
        "is_dry": in_dry_season(month).cast("int"),
    }


def select_measurements(hourly_df: DataFrame) -> DataFrame:
    """Select the feature inputs. They are read several times, so consider materialising them."""
    return hourly_df.select(
        [
            name
            for name in MEASUREMENT_COLUMNS
            if name in hourly_df.columns or name not in GASES
        ]
    )


def _build_complete_features(
    measurements_df: DataFrame, series: SeriesSpec, build_pm25_features: WindowColumns
) -> DataFrame:
    """Build features and drop incomplete rows. The callback supplies the three PM2.5 features."""

    def build_lookback_features(window: WindowSpec) -> dict[str, Column]:
        return {
            **build_pm25_features(window),
            "rain_acc6": F.sum("rain").over(
                trailing_window(window, _LOOKBACK_ROWS + 1)
            ),
        }

    df = with_lookback_columns(
        measurements_df, series, _LOOKBACK_ROWS, build_lookback_features
    ).withColumns(time_features(F.hour("measured_at"), F.month("measured_at")))
    required_cols = [
        name
        for name in (TARGET, "pm25_roll3", "rain_acc6", *GASES)
        if name in df.columns
    ]
    return df.dropna(subset=required_cols).select(
        "site", "measured_at", *get_feature_columns(df), TARGET
    )


def build_features(hourly_df: DataFrame) -> DataFrame:
    """Build the features and target from cleaned hourly station data, dropping incomplete rows.

    Missing lags are imputed with the site mean, and ``pm25_roll3`` includes the current hour. The
    resulting model is therefore a nowcast with partial target leakage.
    """

    def build_pm25_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "pm25_lag1": F.coalesce(F.lag("pm25", 1).over(window), "site_mean"),
            "pm25_lag3": F.coalesce(F.lag("pm25", 3).over(window), "site_mean"),
            "pm25_roll3": F.avg("pm25").over(trailing_window(window, 3)),
        }

    series = STATION_SERIES.measured_on(hourly_df)
    with_mean_df = with_series_mean(
        select_measurements(hourly_df), series, "pm25", "site_mean"
    )
    return _build_complete_features(with_mean_df, series, build_pm25_features)


def build_leak_free_features(hourly_df: DataFrame) -> DataFrame:
    """Build the same features as ``build_features`` without using current or future PM2.5 values.

    ``pm25_roll3`` averages the three preceding rows. Missing PM2.5 features are imputed with the
    mean of the five preceding rows, and the row is dropped if none of those has a value.
    """

    def build_pm25_features(window: WindowSpec) -> dict[str, Column]:
        trailing_mean = F.avg("pm25").over(window.rowsBetween(-_LOOKBACK_ROWS, -1))
        return {
            "pm25_lag1": F.coalesce(F.lag("pm25", 1).over(window), trailing_mean),
            "pm25_lag3": F.coalesce(F.lag("pm25", 3).over(window), trailing_mean),
            "pm25_roll3": F.coalesce(
                F.avg("pm25").over(window.rowsBetween(-3, -1)), trailing_mean
            ),
        }

    return _build_complete_features(
        select_measurements(hourly_df), STATION_SERIES, build_pm25_features
    )


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the feature columns present in ``df``, in model input order."""
    return [name for name in FEATURES if name in df.columns]


def random_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split`` using a seeded hash of the key, since ``randomSplit`` depends on row order."""
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), "site", "measured_at"), F.lit(HOLDOUT_MODULUS)
    )
    return df.withColumn("split", F.when(bucket == 0, TEST).otherwise(TRAIN))


def compute_training_cutoff(df: DataFrame) -> datetime | None:
    """Return the earliest timestamp that covers at least 80% of rows, or None for empty input."""
    counts_df = value_counts(df, [], "measured_at")
    n_values = F.col("n_values")
    n_holdout = F.call_function("div", n_values, F.lit(HOLDOUT_MODULUS))
    cumulative_df = add_cumulative_counts(counts_df, [], band=hour_start("value"))
    return cumulative_df.agg(value_at(n_values - n_holdout - 1)).first()[0]


def temporal_split(df: DataFrame) -> DataFrame:
    """Add ``split``: train for rows at or before ``compute_training_cutoff``, test for the rest."""
    is_train = F.col("measured_at") <= timestamp_ntz_literal(
        compute_training_cutoff(df)
    )
    return df.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST))


def get_train_test_sets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets based on the ``split`` column."""
    return df.filter(F.col("split") == TRAIN), df.filter(F.col("split") == TEST)
