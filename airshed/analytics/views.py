"""Summary metrics for all dashboard views (filter selections), computed in one batch.

Views are joined to partial aggregates, never to individual readings, and then aggregated per view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.analytics.stations import with_time_parts
from airshed.functions.calendar import MONTHS
from airshed.operators.distribution import magnitude_band
from airshed.operators.joins import salted_join

# Log-scale band resolution. PM2.5 values up to 500 fall into about 100 bands.
_BAND_STEPS = 16


def compute_sensor_view_stats(views_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate metrics over each view's selected sensors. An empty selection matches nothing."""
    partials_df = readings.groupBy("sensor_location").agg(
        F.count("*").alias("n_rows"),
        F.max("aqi").alias("aqi_max"),
        *[F.sum(name).alias(f"{name}_sum") for name in ("aqi", "pm25")],
        *[F.count(name).alias(f"{name}_n") for name in ("aqi", "pm25")],
    )
    selections_df = views_df.select(
        "view_id",
        F.explode_outer(F.array_distinct("chosen_sensors")).alias("sensor_location"),
    )
    return (
        salted_join(
            selections_df,
            partials_df,
            ["sensor_location"],
            spread_by="view_id",
            how="left",
        )
        .groupBy("view_id")
        .agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("total"),
            F.try_divide(F.sum("aqi_sum"), F.sum("aqi_n")).alias("aqi_mean"),
            F.max("aqi_max").alias("aqi_max"),
            F.try_divide(F.sum("pm25_sum"), F.sum("pm25_n")).alias("pm25_mean"),
        )
    )


def _month_bitmask(months_col: str) -> Column:
    """Encode the selected months as a bitmask so that equivalent selections share a join key."""
    mask_sql = " + ".join(
        f"if(array_contains({months_col}, {m}), {1 << m}, 0)" for m in MONTHS
    )
    return F.when(F.array_size(months_col) > 0, F.expr(mask_sql)).otherwise(
        sum(1 << m for m in MONTHS)
    )


def _build_monthly_array(template: str) -> Column:
    """Build an array of one SQL expression per month, replacing ``{}`` with its 0-based index."""
    return F.expr(f"array({', '.join(template.format(month - 1) for month in MONTHS)})")


def _selected_months_sql(array_col: str) -> str:
    return ", ".join(
        f"if(getbit(months, {m}) = 1, {array_col}[{m - 1}], NULL)" for m in MONTHS
    )


def _sum_selected_months(array_col: str) -> Column:
    return F.expr(
        " + ".join(f"getbit(months, {m}) * {array_col}[{m - 1}]" for m in MONTHS)
    )


def _count_values_by_month(station_hours: DataFrame) -> DataFrame:
    """Return the monthly counts array ``n`` and the ``band`` for each site and PM2.5 ``value``."""
    return (
        with_time_parts(station_hours)
        .groupBy("site", F.col("pm25").alias("value"))
        .agg(_build_monthly_array("count_if(month - 1 = {})").alias("n"))
        .withColumn("band", F.zeroifnull(magnitude_band("value", _BAND_STEPS)))
    )


def aggregate_selection_bands(
    selections_df: DataFrame, station_hours: DataFrame
) -> DataFrame:
    """Compute count, mean, sum of squared deviations, min and max per site, month mask and band."""
    # Sum offsets from the band edge to avoid catastrophic cancellation in the sum of squares.
    band_edge = F.expm1(F.col("band") / _BAND_STEPS)
    bands_df = (
        _count_values_by_month(station_hours)
        .withColumn("excess", F.col("value") - band_edge)
        .groupBy("site", "band")
        .agg(
            _build_monthly_array("sum(n[{}])").alias("counts"),
            _build_monthly_array("sum(n[{}] * excess)").alias("sums"),
            _build_monthly_array("sum(n[{}] * excess * excess)").alias("squares"),
            _build_monthly_array("min(if(n[{}] > 0, value, NULL))").alias("lows"),
            _build_monthly_array("max(if(n[{}] > 0, value, NULL))").alias("highs"),
        )
    )
    selected_totals = {
        name: _sum_selected_months(name) for name in ("counts", "sums", "squares")
    }
    mean_offset = F.try_divide("sums", "counts")
    return (
        salted_join(selections_df, bands_df, ["site"], "months")
        .withColumns(selected_totals)
        .filter(F.col("counts") > 0)
        .select(
            "site",
            "months",
            "band",
            "counts",
            (band_edge + mean_offset).alias("mean"),
            (F.col("squares") - F.col("sums") * mean_offset).alias("squares"),
            F.expr(f"least({_selected_months_sql('lows')})").alias("low"),
            F.expr(f"greatest({_selected_months_sql('highs')})").alias("high"),
        )
    )


def _summarize_selections(bands_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each selection's non-median stats and the band and offset of both middle values."""
    window = Window.partitionBy(keys)
    counts = F.col("counts")
    total = F.col("total")
    cumulative_df = bands_df.withColumns(
        {
            "before": F.sum(counts).over(window.orderBy("band")) - counts,
            "total": F.sum(counts).over(window),
            "pm25_mean": F.sum(counts * F.col("mean")).over(window)
            / F.sum(counts).over(window),
        }
    )

    def locate_rank(rank: Column) -> Column:
        offset = (rank - F.col("before")).alias("place")
        return F.max(F.when(offset >= 0, F.struct("band", offset)))

    sum_squares = F.sum(
        F.col("squares") + counts * F.pow(F.col("mean") - F.col("pm25_mean"), 2)
    )
    has_variation = F.max("high") > F.min("low")
    variance = F.try_divide(
        F.when(has_variation, F.abs(sum_squares)).otherwise(0.0), total - 1
    )
    return cumulative_df.groupBy(*keys, "total", "pm25_mean").agg(
        F.max("high").alias("pm25_max"),
        F.sqrt(variance).alias("pm25_std"),
        F.array(*[locate_rank(F.shiftright(n, 1)) for n in (total - 1, total)]).alias(
            "middles"
        ),
    )


def compute_station_view_stats(
    views_df: DataFrame, station_hours: DataFrame
) -> DataFrame:
    """Compute PM2.5 stats for each view's site and months. An empty selection means all months.

    A site's distinct selections (at most 2**12) are joined to its roughly 100 value bands,
    regardless of data volume. This yields every statistic except the median and identifies the
    band containing it. Only that band's values are then joined to compute the exact median.
    """
    keys = ["site", "months"]
    selections_df = views_df.select(
        "view_id", "site", _month_bitmask("chosen_months").alias("months")
    )
    summary_df = _summarize_selections(
        aggregate_selection_bands(selections_df.select(keys).distinct(), station_hours),
        keys,
    )
    summary_cols = summary_df.drop("middles").columns

    preceding_counts = _build_monthly_array(
        "sum(n[{0}]) OVER (PARTITION BY site, band ORDER BY value) - n[{0}]"
    )
    counts_df = _count_values_by_month(station_hours).withColumn(
        "earlier", preceding_counts
    )
    rank_offset = F.col("place") - _sum_selected_months("earlier")
    median_positions_df = summary_df.select(*summary_cols, F.inline_outer("middles"))
    stats_df = (
        salted_join(counts_df, median_positions_df, ["site", "band"], "value")
        .filter((rank_offset >= 0) & (rank_offset < _sum_selected_months("n")))
        .groupBy(summary_cols)
        .agg(F.avg("value").alias("pm25_p50"))
    )
    view_stats_df = salted_join(
        selections_df, stats_df, keys, "view_id", "left"
    ).fillna(0, ["total"])
    return view_stats_df.select(
        "view_id", "total", "pm25_mean", "pm25_max", "pm25_p50", "pm25_std"
    )
