"""Queries that train, evaluate and apply the PM2.5 models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.statistics import error_metrics
from airshed.model import boosting, features, forecast, scenarios
from airshed.model.registry import ModelRegistry
from airshed.operators.frames import create_local_df
from airshed.plans.training import get_holdout_predictions, run_backtest, train_model
from airshed.queries.inputs import clean_hours
from airshed.sources.tables import RIDE_SCENARIOS
from airshed.storage.lake import Lake
from airshed.storage.tables import Workspace, materialise

_SPLIT_COLUMNS = ["site", "measured_at", "pm25", "split"]
_RUN_SCHEMA = (
    "run_id string, features string, n_rows bigint, n_train bigint, n_test bigint, mae double, "
    "r2 double"
)
_HELD_OUT_SCHEMA = "site string, measured_at timestamp_ntz, pm25 double, pm25_pred double, pm25_lag1 double"


def model_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's 11 features and target for every usable hourly station row."""
    return features.build_features(clean_hours(spark, data_dir))


def model_past_only_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features using only past values of PM2.5 to avoid target leakage."""
    return features.build_leak_free_features(clean_hours(spark, data_dir))


def model_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the feature rows."""
    return features.random_split(model_feature_frame(spark, data_dir)).select(
        _SPLIT_COLUMNS
    )


def model_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature rows by time: the earliest 80% for training and the rest for testing."""
    return features.temporal_split(model_feature_frame(spark, data_dir)).select(
        _SPLIT_COLUMNS
    )


def persistence_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site errors for the persistence baseline, which predicts the previous reading."""
    by_site = model_feature_frame(spark, data_dir).groupBy("site")
    return by_site.agg(
        F.count("*").alias("n_rows"), *error_metrics("pm25", "pm25_lag1")
    )


def gold_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, save and log the GBT model; return a summary row, or no rows if skipped."""
    run = train_model(Lake.scratch(spark), clean_hours(spark, data_dir))
    if run is None:
        return create_local_df(spark, _RUN_SCHEMA)
    derived_fields = {
        "features": ",".join(run["features"]),
        "n_rows": run["n_train"] + run["n_test"],
    }
    return create_local_df(spark, _RUN_SCHEMA, [run | derived_fields])


def leak_free_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and log a leak-free GBT model; return model and baseline errors per holdout row."""
    lake = Lake.scratch(spark)
    run = train_model(
        lake, clean_hours(spark, data_dir), boosting.BoostingConfig(leak_free=True)
    )
    holdout_df = (
        get_holdout_predictions(lake)
        if run
        else create_local_df(spark, _HELD_OUT_SCHEMA)
    )
    predictions = {
        "abs_error": F.col("pm25_pred"),
        "baseline_error": F.lit(run and run["train_mean"]),
        "persistence_error": F.col("pm25_lag1"),
    }
    error_cols = [
        F.abs(F.col("pm25") - pred).alias(name) for name, pred in predictions.items()
    ]
    return holdout_df.select("site", "measured_at", "pm25", "pm25_pred", *error_cols)


def pm25_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by importance (error reduction), with their chart labels."""
    run = train_model(Lake.scratch(spark), clean_hours(spark, data_dir))
    return boosting.rank_features(spark, run["feature_importance"] if run else {})


def scenario_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score what-if scenarios with the saved model; return PM2.5, outing score, band and gear."""
    lake = Lake.scratch(spark)
    run = train_model(lake, clean_hours(spark, data_dir), explain=False)
    model = ModelRegistry(lake).load_latest() if run else None
    return scenarios.score_requests(RIDE_SCENARIOS.read(spark, data_dir), model)


def pm25_temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each hour of the temporal holdout with a GBT model trained only on earlier data."""
    with Workspace(spark, "holdout") as workspace:
        hourly_df = workspace.keep(
            features.select_measurements(clean_hours(spark, data_dir))
        )
        return boosting.predict_temporal_holdout(features.build_features(hourly_df))


def pm25_prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted PM2.5 for the first 120 holdout rows."""
    return boosting.preview_predictions(pm25_temporal_holdout(spark, data_dir))


def pm25_forecast_6h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast PM2.5 six hours ahead for every hour after the training cutoff."""
    hourly_df = materialise(
        clean_hours(spark, data_dir).select(features.MEASUREMENT_COLUMNS), "hours"
    )
    return forecast.forecast_after_cutoff(
        hourly_df, features.compute_training_cutoff(features.build_features(hourly_df))
    )


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's error metrics for a model retrained on all preceding months."""
    return run_backtest(Lake.scratch(spark), clean_hours(spark, data_dir))
