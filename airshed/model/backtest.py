"""Backtest monthly retraining in two passes over the data, regardless of the number of months.

A linear model can be fitted from its Gram matrix (the sums of pairwise column products), which is
additive. The first pass computes the matrix per month, so the running total covers the next month's
full training set. The second pass scores each row with the model for its month.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import month_start
from airshed.model.features import TARGET, get_feature_columns
from airshed.operators.frames import create_local_df

# L2 penalty on standardised weights. The calendar features are collinear in the first few months.
RIDGE = 1e-3

_MIN_VARIANCE = 1e-10
_MODEL_SCHEMA = "month_start date, n_train bigint, train_mean double, intercept double, weights array<double>"


def _solve_ridge(gram_matrix: np.ndarray, reg_param: float) -> dict:
    """Fit a ridge regression from the Gram matrix of the columns (1, features, target)."""
    count = gram_matrix[0, 0]
    means = gram_matrix[0, 1:] / count
    covariance = gram_matrix[1:, 1:] / count - np.outer(means, means)
    variances = np.diag(covariance)[:-1]
    nonconstant = np.flatnonzero(variances > _MIN_VARIANCE * (1 + means[:-1] ** 2))
    regularised = covariance[np.ix_(nonconstant, nonconstant)] + reg_param * np.diag(
        variances[nonconstant]
    )
    weights = np.zeros(len(variances))
    weights[nonconstant] = np.linalg.solve(regularised, covariance[nonconstant, -1])
    return {
        "n_train": round(count),
        "train_mean": means[-1],
        "intercept": means[-1] - weights @ means[:-1],
        "weights": weights.tolist(),
    }


def train_monthly_models(df: DataFrame, reg_param: float = RIDGE) -> DataFrame:
    """Train a model on all prior rows for each month in the data except the first."""
    columns = ["1D", *get_feature_columns(df), TARGET]
    upper_indices = np.triu_indices(len(columns))
    sums = F.array(
        *[F.expr(f"sum({columns[i]} * {columns[j]})") for i, j in zip(*upper_indices)]
    )
    monthly_stats = df.groupBy(month_start("measured_at")).agg(sums).collect()

    models = []
    cumulative_sums = np.zeros((len(columns), len(columns)))
    for month, month_sums in sorted(monthly_stats):
        if cumulative_sums[0, 0]:
            gram_matrix = cumulative_sums + np.triu(cumulative_sums, 1).T
            models.append(
                {"month_start": month, **_solve_ridge(gram_matrix, reg_param)}
            )
        cumulative_sums[upper_indices] += month_sums
    return create_local_df(df.sparkSession, _MODEL_SCHEMA, models)


def backtest_monthly_retraining(df: DataFrame, reg_param: float = RIDGE) -> DataFrame:
    """Return the MAE of each month's model and of a baseline that predicts the training mean."""
    weights = F.col("weights")
    terms = [
        F.col(name) * weights[index]
        for index, name in enumerate(get_feature_columns(df))
    ]
    prediction = sum(terms, F.col("intercept"))
    # Safe to broadcast: there is one model per calendar month, regardless of data volume.
    return (
        df.withColumn("month_start", month_start("measured_at"))
        .join(F.broadcast(train_monthly_models(df, reg_param)), "month_start")
        .groupBy("month_start", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            F.avg(F.abs(F.col(TARGET) - F.col("train_mean"))).alias("baseline_mae"),
            F.avg(F.abs(F.col(TARGET) - prediction)).alias("mae"),
        )
    )
