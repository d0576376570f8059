"""Batch scoring of what-if requests."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import riding
from airshed.functions.numeric import Limits, holds
from airshed.model.boosting import PREDICTION_COLUMN, predict
from airshed.model.features import time_features

# Request input columns and the ranges that the simulator supports.
INPUT_RANGES: dict[str, Limits] = {
    "hour_of_day": (0, 23),
    "month_no": (1, 12),
    "pm25_last": (0, 80),
    "rain_6h": (0, 50),
    "no2": (0, 80),
    "co": (0, 3),
}


def score_requests(requests_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return the predicted PM2.5, outing score, score band and gear advice per ``scenario_id``.

    Retried requests are deduplicated. A request with a missing or out-of-range input has ``valid``
    set to false and gets null results. Without a model, all requests get null results.
    """
    in_range = [F.col(name).between(*limits) for name, limits in INPUT_RANGES.items()]
    validated_df = requests_df.dropDuplicates(["scenario_id"]).withColumn(
        "valid", holds(reduce(and_, in_range))
    )
    valid = F.col("valid")
    month = F.col("month_no")
    pm25 = F.col(PREDICTION_COLUMN)

    if model is None:
        predictions_df = validated_df.withColumn(
            PREDICTION_COLUMN, F.lit(None).cast("double")
        )
    else:
        features = {
            **time_features(F.col("hour_of_day"), month),
            **dict.fromkeys(
                ("pm25_lag1", "pm25_lag3", "pm25_roll3"), F.col("pm25_last")
            ),
            "rain_acc6": F.col("rain_6h"),
            "no2": F.col("no2"),
            "co": F.col("co"),
        }
        # The model rejects nulls, so zero-fill the features of invalid requests.
        inputs = {
            name: F.when(valid, value).otherwise(0) for name, value in features.items()
        }
        predictions_df = predict(model, validated_df.withColumns(inputs)).withColumn(
            PREDICTION_COLUMN, F.when(valid, F.greatest(pm25, F.lit(0.0)))
        )

    advice = riding.recommend_gear(pm25, F.col("no2"), F.col("rain_6h"), month)
    return predictions_df.withColumn("score", riding.outing_score(pm25, month)).select(
        "scenario_id",
        "valid",
        PREDICTION_COLUMN,
        "score",
        riding.classify_score(F.col("score")).alias("band"),
        F.when(pm25.isNotNull(), advice).alias("advice"),
    )
