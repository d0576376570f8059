"""Distributions and correlations of station measures."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.analytics.stations import with_time_parts
from airshed.functions.statistics import correlation, trend_line
from airshed.operators.distribution import summarize_value_counts, value_counts
from airshed.operators.frames import densify_axis
from airshed.operators.ranking import sample_fixed_size

SUMMARY_MEASURES = ("pm25", "no2", "co", "o3", "so2", "rain")
CORRELATION_MEASURES = ("pm25", "no2", "co", "o3", "rain")

# Charts only show PM2.5 below this limit, because rare spikes would compress the scale.
CHART_MAX_PM25 = 100

# Values within this tolerance below a computed bin edge are treated as equal to the edge.
_BIN_EDGE_TOLERANCE = 1e-9


def _filter_to_chart_range(station_hours: DataFrame) -> DataFrame:
    return with_time_parts(station_hours).filter(F.col("pm25") < CHART_MAX_PM25)


def describe_measures(
    station_hours: DataFrame, measures: Sequence[str] = SUMMARY_MEASURES
) -> DataFrame:
    """Compute network-wide summary statistics for each measure, including exact quartiles."""
    long_df = station_hours.unpivot([], list(measures), "measure", "value")
    counts_df = value_counts(long_df, ["measure"], "value")
    placeholders_df = station_hours.sparkSession.range(1).select(
        F.explode(F.lit(list(measures))).alias("measure"), F.lit(0).alias("n")
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    all_measures_df = counts_df.unionByName(placeholders_df, allowMissingColumns=True)
    return summarize_value_counts(all_measures_df, ["measure"], quartiles).select(
        "measure", "n_values", "mean", "std", "minimum", *quartiles, "maximum"
    )


def compute_fixed_range_histogram(
    station_hours: DataFrame, bins: int = 40
) -> DataFrame:
    """Compute a PM2.5 histogram per season with equal-width bins from 0 to ``CHART_MAX_PM25``."""
    bin_width = CHART_MAX_PM25 / bins
    histogram_df = (
        _filter_to_chart_range(station_hours)
        .groupBy(
            "season",
            (F.floor(F.col("pm25") / bin_width) + 1).cast("int").alias("bin_no"),
        )
        .agg(F.count("*").alias("n_rows"))
    )
    bin_centre = F.bround((F.col("bin_no") - 0.5) * bin_width, 1)
    return densify_axis(
        histogram_df, ["season"], "bin_no", range(1, bins + 1), {"n_rows": 0}
    ).select("season", "bin_no", bin_centre.alias("bin_centre"), "n_rows")


def compute_auto_range_histogram(station_hours: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a PM2.5 histogram per season with equal-width bins over that season's range.

    A zero-width range is padded by 0.5 on each side. The last bin includes its upper edge.
    """
    counts_df = value_counts(_filter_to_chart_range(station_hours), ["season"], "pm25")
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = counts_df.groupBy("season").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )

    low, bin_no = F.col("low"), F.col("bin_no")
    bin_width = (F.col("high") - low) / bins
    raw_bin_no = (
        F.floor(F.try_divide(F.col("value") - low + _BIN_EDGE_TOLERANCE, bin_width)) + 1
    )
    # The ranges are safe to broadcast: one row per season, so three rows at most.
    histogram_df = (
        counts_df.join(F.broadcast(ranges_df), "season")
        .withColumn("bin_no", F.least(raw_bin_no, F.lit(bins)).cast("int"))
        .groupBy(*ranges_df.columns, "bin_no")
        .agg(F.sum("n").alias("n_rows"))
    )
    return densify_axis(
        histogram_df, ranges_df.columns, "bin_no", range(1, bins + 1), {"n_rows": 0}
    ).select(
        "season",
        "bin_no",
        (low + (bin_no - 1) * bin_width).alias("bin_low"),
        F.when(bin_no == bins, F.col("high"))
        .otherwise(low + bin_no * bin_width)
        .alias("bin_high"),
        "n_rows",
    )


def compute_correlations(
    station_hours: DataFrame, measures: Sequence[str] = CORRELATION_MEASURES
) -> DataFrame:
    """Compute Pearson's r per site and ordered pair of measures, using pairwise complete rows.

    Only one triangle of the matrix is aggregated (map-side, before the shuffle) and then mirrored.
    """
    pairs = list(combinations_with_replacement(measures, 2))
    stack_args = []
    for pair_index, (a, b) in enumerate(pairs):
        x, y = F.col(a), F.col(b)
        stack_args += [
            F.lit(pair_index),
            F.when(y.isNotNull(), x),
            F.when(x.isNotNull(), y),
        ]
    upper_triangle_df = (
        station_hours.select(
            "site", F.stack(F.lit(len(pairs)), *stack_args).alias("pair", "x", "y")
        )
        .groupBy("site", "pair")
        .agg(F.count("x").alias("n_pairs"), correlation("x", "y").alias("r"))
    )
    pair_names = F.get(F.array(*[F.lit(list(pair)) for pair in pairs]), "pair")
    ordered_pairs = F.explode(
        F.array_distinct(F.array(pair_names, F.reverse(pair_names)))
    )
    a = F.col("names")[0]
    b = F.col("names")[1]
    r = F.col("r")
    return upper_triangle_df.withColumn("names", ordered_pairs).select(
        "site",
        a.alias("measure_a"),
        b.alias("measure_b"),
        "n_pairs",
        F.when(a == b, F.signum(r)).otherwise(r).alias("r"),
    )


def fit_no2_trend(station_hours: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of PM2.5 on NO2 for each season."""
    return (
        _filter_to_chart_range(station_hours)
        .filter(F.col("no2").isNotNull())
        .groupBy("season")
        .agg(
            F.count("*").alias("n_rows"),
            *trend_line("no2", "pm25"),
            F.pow(correlation("no2", "pm25"), 2).alias("r2"),
        )
    )


def sample_scatter_points(
    station_hours: DataFrame, size: int = 800, per_season: bool = False
) -> DataFrame:
    """Return a deterministic sample of hourly rows for the PM2.5 vs. NO2 scatter plot."""
    points_df = _filter_to_chart_range(station_hours).select(
        "sheet_row_id", "site", "measured_at", "season", "no2", "pm25"
    )
    return sample_fixed_size(
        points_df, size, "sheet_row_id", ["season"] if per_season else []
    )
