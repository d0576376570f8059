"""Test that feature importances reuse the statistics computed during training."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel

from airshed.model import boosting
from airshed.model.boosting import BoostingConfig


def test_importances_from_training_statistics_match_full_rescoring(spark):
    train_df = spark.range(2000).selectExpr(
        "'town' AS site",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL '1' HOUR AS measured_at",
        "id % 83 * 1D AS pm25_lag1",
        "id % 41 * 1D AS no2",
        "id % 3 * 1D AS co",
        "pm25_lag1 * sqrt(no2) / 5 + 9 * co + sin(id) AS pm25",
    )
    model = boosting.fit(train_df, BoostingConfig(trees=5, depth=2))
    with mock.patch.object(
        GBTRegressionModel, "evaluateEachIteration", side_effect=AssertionError
    ):
        importances = boosting.compute_feature_importances(model, train_df)
    assert min(importances.values()) > 0
    expected = boosting.compute_feature_importances(
        PipelineModel(model.stages), train_df
    )
    assert importances == pytest.approx(expected, rel=1e-9)
