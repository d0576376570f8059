"""Jobs that train models and log each run to the model registry."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.statistics import error_metrics
from airshed.model import backtest, boosting, features
from airshed.model.boosting import (
    PREDICTION_COLUMN,
    DEFAULT_BOOSTING_CONFIG,
    BoostingConfig,
)
from airshed.model.features import TARGET, get_feature_columns
from airshed.model.registry import ModelRegistry
from airshed.operators.frames import round_float_columns
from airshed.storage.lake import Lake
from airshed.storage.tables import Workspace, load_table, write_table

log = logging.getLogger(__name__)

GOLD_REPORT = "report.json"


def train_model(
    lake: Lake,
    hourly_df: DataFrame,
    config: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
    explain: bool = True,
) -> dict | None:
    """Train, evaluate and save a model using an 80/20 split of the cleaned hourly data.

    The split is random, or temporal over leak-free features if ``config.leak_free`` is set. Logs
    the run, writes the holdout predictions, adds the model summary to the Gold report and returns
    that summary. Feature importances and the prediction preview are included only with ``explain``.
    Returns None without training if either the train or the test set is empty.
    """
    with Workspace(lake.spark, "training") as workspace:
        hourly_df = workspace.keep(features.select_measurements(hourly_df))
        if config.leak_free:
            split_df = features.temporal_split(
                workspace.keep(features.build_leak_free_features(hourly_df))
            )
        else:
            split_df = features.random_split(
                workspace.keep(features.build_features(hourly_df))
            )
        stats_expr = F.struct(F.count("*"), F.avg(TARGET), F.max("measured_at"))
        stats_by_split = dict(split_df.groupBy("split").agg(stats_expr).collect())
        if len(stats_by_split) < 2:
            log.warning("too few usable hours to train and judge a model")
            return None
        n_train, train_mean, train_cutoff = stats_by_split[features.TRAIN]

        train_df, test_df = features.get_train_test_sets(split_df)
        model = boosting.fit(train_df, config, n_train)
        predictions = write_table(
            boosting.predict(model, test_df), lake.gold / "held_out"
        )
        errors = round_float_columns(
            predictions.rows.agg(*error_metrics(TARGET, PREDICTION_COLUMN)), 3
        ).first()
        metrics = {"n_train": n_train, "n_test": predictions.n_rows, **errors.asDict()}
        parameters = {
            "model": "gradient-boosted trees",
            **asdict(config),
            "feature_frame": (
                "past only" if config.leak_free else "with the present hour"
            ),
            "cutoff": train_cutoff.isoformat() if config.leak_free else None,
        }
        run = ModelRegistry(lake).record(
            parameters, get_feature_columns(train_df), metrics, model
        )
        model_summary = {
            name: run[name]
            for name in ("run_id", "model_path", "parameters", "features")
        }
        model_summary |= {**metrics, "train_mean": train_mean}
        if explain:
            preview_rows = sorted(
                boosting.preview_predictions(predictions.rows).collect()
            )
            model_summary |= {
                "feature_importance": boosting.compute_feature_importances(
                    model, train_df
                ),
                "sample_real": [row["pm25_real"] for row in preview_rows],
                "sample_predicted": [row[PREDICTION_COLUMN] for row in preview_rows],
            }

    report_path = lake.gold / GOLD_REPORT
    report_path.write_json(
        {
            **(report_path.read_json() if report_path.exists() else {}),
            "model": model_summary,
        }
    )
    return model_summary


def get_holdout_predictions(lake: Lake) -> DataFrame:
    """Load the latest model's holdout feature rows with their ``pm25_pred`` predictions."""
    return load_table(lake.gold / "held_out").rows


def run_backtest(lake: Lake, hourly_df: DataFrame) -> DataFrame:
    """Backtest monthly retraining on cleaned hourly data; save results and log a run per month."""
    with Workspace(lake.spark, "backtest") as workspace:
        features_df = workspace.keep(features.build_features(hourly_df))
        monthly_results = write_table(
            backtest.backtest_monthly_retraining(features_df), lake.gold / "backtest"
        ).rows
    registry = ModelRegistry(lake)
    for row in sorted(monthly_results.collect()):
        metrics = row.asDict()
        test_month = metrics.pop("month_start")
        parameters = {
            "model": "ridge regression",
            "ridge": backtest.RIDGE,
            "month": test_month,
        }
        registry.record(parameters, get_feature_columns(features_df), metrics)
    return monthly_results
