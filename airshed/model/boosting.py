"""Histogram-based training of gradient-boosted trees, with scoring through MLlib."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.feeds import STATION_LIMITS
from airshed.model import histograms
from airshed.model.export import to_mllib_model
from airshed.model.features import (
    TARGET,
    get_feature_columns,
    get_train_test_sets,
    temporal_split,
)
from airshed.operators.frames import create_local_df
from airshed.operators.ranking import SEED
from airshed.session import get_shared_folder
from airshed.storage.tables import materialise

PREDICTION_COLUMN = "pm25_pred"
PREVIEW_POINTS = 120

# Display labels for feature name prefixes in the feature importance chart.
LABEL_PREFIXES = {"pm25": "PM25", "rain": "Chuva", "hour": "Hora", "month": "Mês"}

# Each tree level runs as a Spark job, so training uses one task per core. Below the minimum row
# count, task startup overhead dominates; above the maximum, cached blocks become too large.
_MIN_ROWS_PER_TASK = 15_000
_MAX_ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class BoostingConfig:
    """Model hyperparameters. MLlib's default of 32 bins is too coarse for rare high readings.

    A ``leak_free`` model is trained on past-only features and evaluated on a temporal holdout.
    """

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.05
    seed: int = SEED
    bins: int = 256
    leak_free: bool = False


DEFAULT_BOOSTING_CONFIG = BoostingConfig()


def fit(
    train: DataFrame,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
    n_rows: int = 0,
) -> PipelineModel:
    """Fit a model on all rows of ``train``. Pass ``n_rows`` to skip the initial count.

    Rows are repartitioned and sorted by key, so the model is independent of input order and
    partitioning. The rows and residuals are checkpointed to the shared folder, so the job for each
    tree level serializes no query plan and recovering from executor loss only requires a reread.
    """
    spark = train.sparkSession
    get_shared_folder(spark)
    n_tasks = _choose_task_count(
        n_rows or train.count(), spark.sparkContext.defaultParallelism
    )
    key_cols = ["measured_at", "site"]
    encoder = _build_feature_encoder(get_feature_columns(train), boosting.bins)
    discretizer, assembler = encoder.stages
    input_cols = assembler.getInputCols()
    bin_edges = histograms.compute_bin_edges(
        discretizer.transform(train), input_cols, boosting.bins
    )
    partitioned_df = train.repartition(n_tasks, *key_cols).sortWithinPartitions(
        *key_cols
    )
    examples_df = discretizer.transform(partitioned_df).select(
        *input_cols, F.col(TARGET).cast("double")
    )
    hyperparams = boosting.trees, boosting.depth, boosting.learning_rate
    trees = histograms.train_boosted_trees(examples_df, bin_edges, *hyperparams)
    model_params = {
        "labelCol": TARGET,
        "predictionCol": PREDICTION_COLUMN,
        "lossType": "squared",
        "maxIter": boosting.trees,
        "maxDepth": boosting.depth,
        "stepSize": float(boosting.learning_rate),
        "seed": boosting.seed,
        "maxBins": boosting.bins,
    }
    model = PipelineModel(
        [encoder, to_mllib_model(spark, trees, bin_edges, model_params)]
    )
    model.removed_errors = histograms.removed_errors(trees)
    return model


def _choose_task_count(n_rows: int, cores: int) -> int:
    """Use a multiple of the core count if data allows, since each job waits for its last task."""
    waves = math.ceil(n_rows / (cores * _MAX_ROWS_PER_TASK))
    return min(waves * cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK))


def _build_feature_encoder(features: Sequence[str], bins: int) -> PipelineModel:
    """Build a pipeline that maps features to at most ``bins`` log-scale bins and vectorizes them.

    MLlib's quantile binning would put the few readings at the instrument's limit in the same bin as
    all other high-pollution hours, degrading the predictions for those hours.
    """
    scale = int((bins - 1) / math.log1p(STATION_LIMITS[TARGET][1]))
    bin_exprs = {
        f"{name}_bin": f"rint(sign({name}) * log1p(abs({name})) * {scale})"
        for name in features
    }
    columns = ", ".join(f"{expr} AS {name}" for name, expr in bin_exprs.items())
    discretizer = SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
    return PipelineModel(
        [discretizer, VectorAssembler(inputCols=list(bin_exprs), outputCol="features")]
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``pm25_pred`` column. Input rows must have all features."""
    return model.transform(df).select(*df.columns, PREDICTION_COLUMN)


def predict_temporal_holdout(
    df: DataFrame, boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG
) -> DataFrame:
    """Train on the earliest 80% of the feature rows and return predictions for the rest."""
    train_df, test_df = get_train_test_sets(temporal_split(materialise(df, "features")))
    if test_df.isEmpty():
        predictions_df = test_df.withColumn(
            PREDICTION_COLUMN, F.lit(None).cast("double")
        )
    else:
        predictions_df = predict(fit(train_df, boosting), test_df)
    error = F.abs(F.col(TARGET) - F.col(PREDICTION_COLUMN))
    return predictions_df.select(
        "site", "measured_at", TARGET, PREDICTION_COLUMN, error.alias("abs_error")
    )


def preview_predictions(
    predictions_df: DataFrame, n_points: int = PREVIEW_POINTS
) -> DataFrame:
    """Return the earliest predicted and actual values as chart points numbered from 0."""
    point = F.struct(
        "measured_at",
        "site",
        F.bround(TARGET, 2).alias("pm25_real"),
        F.bround(PREDICTION_COLUMN, 2).alias(PREDICTION_COLUMN),
    )
    return (
        predictions_df.orderBy("measured_at", "site")
        .limit(n_points)
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select(F.posexplode("points").alias("point_no", "point"))
        .select(
            "point_no",
            "point.site",
            "point.measured_at",
            "point.pm25_real",
            "point.pm25_pred",
        )
    )


def compute_feature_importances(
    model: PipelineModel, train: DataFrame
) -> dict[str, float]:
    """Return each feature's share of the total reduction in squared training error.

    MLlib's built-in importances weight all trees' gains equally, although every tree after the
    first is scaled by the learning rate. Here each tree is weighted by its actual loss reduction.
    Models returned by ``fit`` store these reductions; loaded models rescore the training data.
    """
    encoder, gbt_model = model.stages
    if hasattr(model, "removed_errors"):
        loss_reductions = np.array(model.removed_errors)
    else:
        losses = gbt_model.evaluateEachIteration(encoder.transform(train), "squared")
        loss_reductions = -np.diff([train.agg(F.var_pop(TARGET)).first()[0], *losses])
    tree_importances = np.array(
        [tree.featureImportances.toArray() for tree in gbt_model.trees]
    )
    importances = loss_reductions.clip(min=0) @ tree_importances
    return dict(
        zip(
            get_feature_columns(train),
            (importances / (importances.sum() or 1)).tolist(),
        )
    )


def feature_label(feature: str) -> str:
    """Return the chart label for a feature."""
    prefix, *rest = feature.split("_")
    return " ".join([LABEL_PREFIXES.get(prefix, prefix) if rest else prefix, *rest])


def rank_features(spark: SparkSession, shares: Mapping[str, float]) -> DataFrame:
    """Rank ``compute_feature_importances`` output, highest first. Empty input returns no rows."""
    ranked = sorted(shares.items(), key=lambda entry: -entry[1])
    records = [
        {
            "feature": feature,
            "label": feature_label(feature),
            "importance": importance,
            "importance_pct": round(100 * importance, 2),
            "rank_no": rank,
        }
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    schema = "feature string, label string, importance double, importance_pct double, rank_no int"
    return create_local_df(spark, schema, records)
