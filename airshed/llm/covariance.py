"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the half of a group whose covariance has the smallest
determinant. It is approximated with concentration steps (Rousseeuw and Van Driessen, 1999): select
the half closest to the current estimate, then refit. Each step is a single aggregation. Rows are
bucketed into narrow distance bands, so updating a group takes a few hundred sums regardless of its
row count. The band that straddles the cutoff is weighted proportionally.

Text features are often exactly zero for most rows, which would make the covariance singular. A
floor is therefore added to each variance, as in the regularised estimator of Boudt et al. (2020).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.grouping import LookupTable
from airshed.operators.ranking import first_per_key
from airshed.storage.lake import HadoopPath
from airshed.storage.tables import Workspace

_ESTIMATE_SCHEMA = (
    "group string, start int, n long, centre array<double>, whitening array<double>,"
    " log_determinant double, gain double"
)
_BANDS_PER_DOUBLING = 32
_REWEIGHTING_LEVEL = 0.975


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty formula, accurate to about 1%."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3


def _consistency_factor(support_fraction: float, dof: int) -> float:
    """Return the covariance correction for a Gaussian trimmed to its central ``support_fraction``."""
    if support_fraction >= 1:
        return 1.0
    variance = 2 / (9 * (dof + 2))
    cube_root = (chi_square_quantile(support_fraction, dof) / (dof + 2)) ** (1 / 3)
    return support_fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(
        cube_root
    )


def squared_mahalanobis_distance(features: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance. Requires ``centre`` and ``whitening`` columns."""
    centred = [f"(`{name}` - centre[{index}])" for index, name in enumerate(features)]
    whitened = (
        " + ".join(
            f"whitening[{row * len(centred) + col}] * {centred[col]}"
            for col in range(row + 1)
        )
        for row in range(len(centred))
    )
    return F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def fit_robust_covariance(
    points: DataFrame,
    std_floors: Mapping[str, float],
    tolerance: float = 1e-2,
    max_steps: int = 30,
) -> LookupTable:
    """Fit the reweighted MCD estimate of each ``group``: ``n``, ``centre`` and ``whitening``.

    ``points`` must have ``group``, a ``row_key`` for salting skewed groups, and a finite column for
    each key of ``std_floors``, which maps features to minimum standard deviations. ``whitening`` is
    the inverse of the covariance's Cholesky factor, in row-major order. Concentration steps run
    from two initial estimates, the medians and the means, until no log-determinant decreases by
    more than ``tolerance``. The better estimate is then refitted on all of its inliers. The fit
    uses no randomness.
    """
    spark = points.sparkSession
    with Workspace(spark, "covariance") as workspace:
        estimates = _build_group_lookup(
            _compute_initial_estimates(points, std_floors), workspace.place()
        )
        for _ in range(max_steps):
            estimates = _build_group_lookup(
                _refit(points, estimates, std_floors, reweight=False), workspace.place()
            )
            max_gain = estimates.rows.select(F.inline("estimates")).agg(F.max("gain"))
            if (max_gain.first()[0] or 0) <= tolerance:
                break
        candidates = estimates.rows.select("group", F.inline("estimates"))
        best = first_per_key(
            candidates, ["group"], F.round("log_determinant", 9), "start"
        )
        reweighted = _refit(
            points,
            _build_group_lookup(best, workspace.place()),
            std_floors,
            reweight=True,
        )
        reweighted = reweighted.select("group", "n", "centre", "whitening")
        return LookupTable.store(
            reweighted, "group", HadoopPath.scratch(spark, "robust-estimates")
        )


def _build_group_lookup(estimates: DataFrame, path: HadoopPath) -> LookupTable:
    estimate_list = F.collect_list(F.struct(*estimates.drop("group").columns)).alias(
        "estimates"
    )
    return LookupTable.store(
        estimates.groupBy("group").agg(estimate_list), "group", path
    )


def _compute_initial_estimates(
    points: DataFrame, std_floors: Mapping[str, float]
) -> DataFrame:
    """Return two diagonal estimates: medians with the floors, and means with standard deviations."""

    def build_estimate(
        start_id: int, centres: list[Column], scales: list[Column]
    ) -> Column:
        whitening = [
            1 / scale if i == j else F.lit(0.0)
            for i, scale in enumerate(scales)
            for j in indices
        ]
        return F.struct(
            F.lit(start_id).alias("start"),
            F.array(*centres).alias("centre"),
            F.array(*whitening).alias("whitening"),
            F.lit(math.inf).alias("log_determinant"),
        )

    indices = range(len(std_floors))
    # An exact median buffers every distinct value, so quantise to a tenth of the floor first.
    medians = [
        F.median(F.rint(F.col(name) * 10 / floor)) * floor / 10
        for name, floor in std_floors.items()
    ]
    stddevs = [
        F.hypot(F.stddev_pop(name), F.lit(floor)) for name, floor in std_floors.items()
    ]
    initial_estimates = F.array(
        build_estimate(0, medians, [F.lit(floor) for floor in std_floors.values()]),
        build_estimate(1, [F.avg(name) for name in std_floors], stddevs),
    )
    return (
        points.groupBy("group")
        .agg(initial_estimates.alias("starts"))
        .select("group", F.inline("starts"))
    )


def _refit(
    points: DataFrame,
    estimates: LookupTable,
    std_floors: Mapping[str, float],
    reweight: bool,
) -> DataFrame:
    """Update the estimates in one pass over all rows, aggregating moments by distance band."""
    features = list(std_floors)
    pairs = combinations_with_replacement(
        ["1D", *(f"`{name}`" for name in features)], 2
    )
    moments_sql = ", ".join(f"sum({left} * {right})" for left, right in pairs)
    band = F.floor(
        F.log2(F.greatest(squared_mahalanobis_distance(features), F.lit(2**-8)))
        * _BANDS_PER_DOUBLING
    )
    bands = (
        estimates.onto(points, "row_key")
        .select("group", *features, F.inline("estimates"))
        .groupBy("group", "start", "log_determinant", band.alias("band"))
        .agg(F.expr(f"array({moments_sql})").alias("moments"))
    )
    floor_matrix = np.diag(np.square(list(std_floors.values())))

    def update_estimates(group: pa.Table) -> pa.Table:
        by_start = group.to_pandas().sort_values("band").groupby("start")
        updated = [
            {"group": rows["group"].iat[0], "start": np.int32(start_id)}
            | _estimate_from_bands(rows, floor_matrix, reweight)
            for start_id, rows in by_start
        ]
        return pa.Table.from_pylist(updated)

    return bands.groupBy("group").applyInArrow(update_estimates, _ESTIMATE_SCHEMA)


def _estimate_from_bands(
    bands: pd.DataFrame, floor_matrix: np.ndarray, reweight: bool
) -> dict:
    n_features = len(floor_matrix)
    moments = np.stack(bands["moments"])
    counts = moments[:, 0]
    n = round(counts.sum())
    n_support = min(n, (n + n_features + 1) // 2)
    weights = np.clip((n_support - (counts.cumsum() - counts)) / counts, 0, 1)
    support_fraction = n_support / n
    if reweight:
        squared_distances = np.exp2(bands["band"].to_numpy() / _BANDS_PER_DOUBLING)
        weights[
            squared_distances <= chi_square_quantile(_REWEIGHTING_LEVEL, n_features)
        ] = 1
        support_fraction = _REWEIGHTING_LEVEL

    moment_matrix = np.zeros((n_features + 1, n_features + 1))
    upper = np.triu_indices(n_features + 1)
    moment_matrix[upper] = moment_matrix.T[upper] = (
        weights @ moments / (weights @ counts)
    )
    centre = moment_matrix[0, 1:]
    scatter = _consistency_factor(support_fraction, n_features) * (
        moment_matrix[1:, 1:] - np.outer(centre, centre)
    )
    cholesky_factor = np.linalg.cholesky(scatter + floor_matrix)
    log_determinant = 2 * np.log(cholesky_factor.diagonal()).sum()
    return {
        "n": n,
        "centre": centre,
        "whitening": np.linalg.inv(cholesky_factor).ravel(),
        "log_determinant": log_determinant,
        "gain": bands["log_determinant"].iat[0] - log_determinant,
    }
