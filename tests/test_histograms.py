"""Compare histogram-based tree training with MLlib's row-based implementation."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from airshed.model import boosting, histograms
from airshed.model.boosting import BoostingConfig


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 60_000, 1, 3).selectExpr(
        "'town' AS site",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL '1' HOUR AS measured_at",
        "rand(1) * 80 AS pm25_lag1",
        "rand(2) * 40 AS no2",
        "1.0D AS co",
        "pm25_lag1 * sqrt(no2) / 5 + rand(3) AS pm25",
    )


def test_trees_match_mllib_without_calling_mllib_fit(rows):
    with mock.patch.object(GBTRegressor, "fit", side_effect=AssertionError):
        model = boosting.fit(rows, BoostingConfig(trees=3, depth=4))
    encoder, gbt_model = model.stages
    estimator = GBTRegressor(
        labelCol="pm25", maxIter=3, maxDepth=4, stepSize=0.05, maxBins=256
    )
    mllib_model = estimator.fit(encoder.transform(rows))

    scored_df = mllib_model.transform(model.transform(rows))
    assert (
        scored_df.agg(F.max(F.abs(scored_df.prediction - scored_df.pm25_pred))).first()[
            0
        ]
        < 1e-9
    )
    assert gbt_model.treeWeights == mllib_model.treeWeights
    importances = gbt_model.featureImportances.toArray()
    assert importances == pytest.approx(mllib_model.featureImportances.toArray())


def test_splits_are_independent_of_block_size_partitioning_and_checkpointing(rows):
    train_df = rows.select(
        F.rint("pm25_lag1").alias("a"), F.rint("no2").alias("b"), "pm25"
    )
    edges = histograms.compute_bin_edges(train_df, ["a", "b"], 64)
    assert list(map(len, edges)) == [63, 40]
    expected = histograms.train_boosted_trees(
        train_df.repartition(1), edges, 3, 2, 0.05
    )
    with mock.patch.multiple(histograms, BLOCK_ROWS=1, _TREES_PER_CHECKPOINT=1):
        actual = histograms.train_boosted_trees(train_df, edges, 3, 2, 0.05)
    assert [tree.splits for tree in actual] == [tree.splits for tree in expected]
    assert {tree.moments[1][0] for tree in actual} == {60_000}
