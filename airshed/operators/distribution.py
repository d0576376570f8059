"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory. Here rows
are first pre-aggregated into value counts, which greatly reduces sensor data before the shuffle.
The counts are then ranked in parallel within narrow value bands, and only one row per band is
combined at the group level. The approach therefore does not rely on low cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from airshed.functions import ColumnOrName, as_column
from airshed.functions.statistics import has_variation

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    value: ColumnOrName,
    *partial_aggs: Column,
) -> DataFrame:
    """Compute the count ``n`` and any ``partial_aggs`` per group and ``value``, including null."""
    grouped = df.groupBy(*keys, as_column(value).alias("value"))
    return grouped.agg(F.count("*").alias("n"), *partial_aggs)


def magnitude_band(value: ColumnOrName, resolution: int = 1024) -> Column:
    """Return a non-decreasing, log-scale band index; relative band width is about 1/resolution."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)


def add_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], band: Column | None = None
) -> DataFrame:
    """Add cumulative counts within each group, ordered by value.

    Adds ``n_before`` (the count of smaller values), the group's ``n_values`` and, for numeric
    values, ``group_mean``. Nulls are not counted. ``band`` must be non-decreasing in ``value``.
    """
    weight = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    is_numeric = isinstance(counts_df.schema["value"].dataType, NumericType)
    weighted_value = (
        F.col("value") * F.col("n") if is_numeric else F.lit(None).cast("double")
    )
    running_frame = (Window.unboundedPreceding, 0)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    band_window = Window.partitionBy("_band", *keys)
    value_window = band_window.orderBy("value")
    banded_df = counts_df.withColumn(
        "_band", magnitude_band("value") if band is None else band
    )
    banded_df = banded_df.withColumns(
        {
            "_leads": F.row_number().over(value_window) == 1,
            "_in_band": F.sum(weight).over(value_window.rowsBetween(*running_frame))
            - weight,
            "_band_n": F.sum(weight).over(value_window.rowsBetween(*full_frame)),
            "_band_sum": F.sum(weighted_value).over(
                value_window.rowsBetween(*full_frame)
            ),
        }
    )

    # The first rows of a group's bands share a window partition; the rest stay partitioned by band.
    is_first = F.col("_leads")
    group_window = Window.partitionBy("_lane", "_leads", *keys).orderBy("_band")
    band_n = F.when(is_first, F.col("_band_n"))
    band_sum = F.when(is_first, F.col("_band_sum"))
    offsets_df = banded_df.withColumn(
        "_lane", F.when(~is_first, F.col("_band"))
    ).withColumns(
        {
            "_band_start": F.sum(band_n).over(group_window.rowsBetween(*running_frame))
            - band_n,
            "_group_n": F.sum(band_n).over(group_window.rowsBetween(*full_frame)),
            "_group_sum": F.sum(band_sum).over(group_window.rowsBetween(*full_frame)),
        }
    )

    n_values = F.max("_group_n").over(band_window)
    return offsets_df.select(
        *counts_df.columns,
        (F.max("_band_start").over(band_window) + F.col("_in_band")).alias("n_before"),
        n_values.alias("n_values"),
        F.try_divide(F.max("_group_sum").over(band_window), n_values).alias(
            "group_mean"
        ),
    )


def value_at(position: Column) -> Column:
    """Return the value at a 0-based position, as an aggregate over ``add_cumulative_counts``."""
    return F.max(F.when(F.col("n_before") <= position, F.col("value")))


def quantile(p: float) -> Column:
    """Return the ``p`` quantile, as an aggregate over ``add_cumulative_counts``.

    Values are linearly interpolated at position ``p * (n - 1)``.
    """
    position = (F.col("n_values") - 1) * p
    low = value_at(F.floor(position))
    high = value_at(F.ceil(position))
    return low + (high - low) * F.max(position % 1)


def summarize_value_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    *final_aggs: Column,
) -> DataFrame:
    """Summarise ``value_counts`` per group, in one pass over the source rows.

    Returns ``n_rows`` (including nulls), ``n_values``, ``mean``, sample ``std``, ``minimum``,
    ``maximum``, the named exact quantiles and any ``final_aggs`` over the partial aggregates.
    """
    ranked_df = add_cumulative_counts(counts_df, keys)
    n_values = F.coalesce(F.max("n_values"), F.lit(0))
    sum_squares = F.sum(F.col("n") * F.pow(F.col("value") - F.col("group_mean"), 2))
    variance = F.try_divide(
        F.when(has_variation("value"), sum_squares).otherwise(0.0), n_values - 1
    )
    return ranked_df.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        n_values.alias("n_values"),
        F.max("group_mean").alias("mean"),
        F.when(n_values > 1, F.sqrt(variance)).alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        *[quantile(p).alias(name) for name, p in quantiles.items()],
        *final_aggs,
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Approximate quantiles to within ``rank_error``, with one shuffle of fixed-size sketches.

    Also returns exact ``n_values``, ``minimum`` and ``maximum``. All-null groups are omitted.
    """
    sketch = F.approx_percentile(
        value_col, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_values"),
            F.min(value_col).alias("minimum"),
            *[sketch[index].alias(name) for index, name in enumerate(quantiles)],
            F.max(value_col).alias("maximum"),
        )
    )
