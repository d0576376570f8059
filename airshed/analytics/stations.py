"""Main station metrics per site: PM2.5 statistics, time profiles, rain and guideline exceedance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import HOURS, MONTHS, in_dry_season, month_label, season
from airshed.functions.numeric import round_for_comparison, percent
from airshed.functions.riding import PM25_GUIDELINE
from airshed.functions.statistics import highest_by, lowest_by, has_variation
from airshed.operators.distribution import summarize_value_counts, value_counts
from airshed.operators.frames import densify_axis

# Daily rainfall classes as (inclusive upper bound in mm, dashboard label).
RAIN_CLASSES = (
    (0, "0mm (seco)"),
    (5, "1–5mm (leve)"),
    (20, "5–20mm (mod.)"),
    (10000, "≥20mm (forte)"),
)

WET_DAY_MM = 5

# First and last hour of the evening peak, when the air stagnates over the town.
EVENING_HOURS = (19, 21)


def with_time_parts(station_hours: DataFrame) -> DataFrame:
    """Add ``hour``, ``month`` and dashboard ``season`` columns for grouping across years."""
    month = F.month("measured_at")
    return station_hours.withColumns(
        {"hour": F.hour("measured_at"), "month": month, "season": season(month)}
    )


def _exceeds_guideline() -> Column:
    return F.col("pm25") > PM25_GUIDELINE


def compute_site_totals(station_hours: DataFrame) -> DataFrame:
    """Compute the row count and PM2.5 mean, maximum and standard deviation per site."""
    stddev = F.when(has_variation("pm25"), F.stddev_samp("pm25")).when(
        F.count("pm25") > 1, 0.0
    )
    return station_hours.groupBy("site").agg(
        F.count("*").alias("total"),
        F.avg("pm25").alias("pm25_mean"),
        F.max("pm25").alias("pm25_max"),
        stddev.alias("pm25_std"),
    )


def summarize_sites(station_hours: DataFrame) -> DataFrame:
    """Return the ``compute_site_totals`` metrics plus the exact median, which requires a sort."""
    summary_df = summarize_value_counts(
        value_counts(station_hours, ["site"], "pm25"), ["site"], {"pm25_p50": 0.5}
    )
    return summary_df.select(
        "site",
        F.col("n_rows").alias("total"),
        F.col("mean").alias("pm25_mean"),
        F.col("maximum").alias("pm25_max"),
        "pm25_p50",
        F.col("std").alias("pm25_std"),
    )


def compute_monthly_profile(station_hours: DataFrame) -> DataFrame:
    """Compute PM2.5 mean, maximum and exact median and p75 per site and month of year."""
    keys = ["site", "month"]
    quantiles = {"pm25_median": 0.5, "pm25_p75": 0.75}
    return summarize_value_counts(
        value_counts(with_time_parts(station_hours), keys, "pm25"), keys, quantiles
    ).select(
        *keys,
        month_label("month").alias("month_label"),
        "n_values",
        F.col("mean").alias("pm25_mean"),
        *quantiles,
        F.col("maximum").alias("pm25_max"),
    )


def compute_diurnal_profile(station_hours: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute mean PM2.5 per site, hour of day and any ``extra_keys``, such as season or month.

    Every non-empty group has all 24 hours; missing hours are zero-filled.
    """
    keys = ["site", *extra_keys]
    hourly_df = (
        with_time_parts(station_hours)
        .groupBy(*keys, "hour")
        .agg(F.count("*").alias("n_rows"), F.avg("pm25").alias("pm25_mean"))
    )
    return densify_axis(hourly_df, keys, "hour", HOURS, {"n_rows": 0, "pm25_mean": 0.0})


def build_heatmap(station_hours: DataFrame) -> DataFrame:
    """Pivot mean PM2.5 into 24 hourly rows per site and columns ``m01``-``m12``, zero-filled."""
    monthly_means = {
        f"m{month:02}": F.avg(F.when(F.col("month") == month, F.col("pm25")))
        for month in MONTHS
    }
    pivoted_df = (
        with_time_parts(station_hours)
        .groupBy("site", "hour")
        .agg(
            *[
                F.coalesce(mean, F.lit(0.0)).alias(name)
                for name, mean in monthly_means.items()
            ]
        )
    )
    return densify_axis(
        pivoted_df, ["site"], "hour", HOURS, dict.fromkeys(monthly_means, 0.0)
    )


def build_heatmap_cells(station_hours: DataFrame) -> DataFrame:
    """Unpivot the ``build_heatmap`` output into one row per site, hour and month."""
    heatmap_df = build_heatmap(station_hours)
    cells = F.posexplode(F.array(*heatmap_df.columns[2:])).alias(
        "position", "pm25_mean"
    )
    return heatmap_df.select("site", "hour", cells).select(
        "site", "hour", (F.col("position") + 1).alias("month"), "pm25_mean"
    )


def compute_exceedance_rates(station_hours: DataFrame) -> DataFrame:
    """Compute the percentage of hours known to exceed the guideline per site, for all 12 months."""
    monthly_df = (
        with_time_parts(station_hours)
        .groupBy("site", "month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(_exceeds_guideline()).alias("n_over"),
        )
        .withColumn("pct_over", percent("n_over", "n_rows"))
    )
    return densify_axis(
        monthly_df,
        ["site"],
        "month",
        MONTHS,
        {"n_rows": 0, "n_over": 0, "pct_over": 0.0},
    )


def aggregate_site_days(station_hours: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate row count, exceedances, PM2.5 mean and max, and total rain per site and date."""
    return station_hours.groupBy(
        "site", F.to_date("measured_at").alias("reading_date")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(_exceeds_guideline()).alias("n_over"),
        F.avg("pm25").alias("pm25_mean"),
        F.max("pm25").alias("pm25_max"),
        F.coalesce(F.sum("rain"), F.lit(0.0)).alias("rain_sum"),
        *extra_aggs,
    )


def classify_rain(rain_mm: Column) -> Column:
    """Return the 1-based ``RAIN_CLASSES`` index for daily rain, or null above the last bound."""
    rounded_mm = round_for_comparison(rain_mm, 6)
    classes = enumerate(RAIN_CLASSES, start=1)
    return F.coalesce(
        *[F.when(rounded_mm <= max_mm, index) for index, (max_mm, _) in classes]
    )


def compute_pm25_by_rain_class(station_hours: DataFrame) -> DataFrame:
    """Average the daily mean PM2.5 per site and daily rainfall class."""
    labels = F.lit([label for _, label in RAIN_CLASSES])
    return (
        aggregate_site_days(station_hours)
        .groupBy("site", classify_rain(F.col("rain_sum")).alias("bin_no"))
        .agg(F.count("*").alias("n_days"), F.avg("pm25_mean").alias("pm25_mean"))
        .filter(F.col("bin_no").isNotNull())
        .withColumn("bin_label", F.get(labels, F.col("bin_no") - 1))
        .select("site", "bin_no", "bin_label", "n_days", "pm25_mean")
    )


def compute_key_findings(station_hours: DataFrame) -> DataFrame:
    """Compute seasonal and wet/dry PM2.5 ratios and dry-season evening exceedance per site.

    Hourly rows are rolled up by day, then month, then site, in a single pass.
    """
    measured_at = F.col("measured_at")
    is_dry_season_evening = in_dry_season(F.month(measured_at)) & F.hour(
        measured_at
    ).between(*EVENING_HOURS)
    daily_df = aggregate_site_days(
        station_hours,
        F.sum("pm25").alias("pm25_sum"),
        F.count("pm25").alias("n_values"),
        F.count_if(is_dry_season_evening).alias("evenings"),
        F.count_if(is_dry_season_evening & _exceeds_guideline()).alias("evenings_over"),
    )

    rain_mm = round_for_comparison("rain_sum", 6)
    wet_day_pm25 = F.when(rain_mm > WET_DAY_MM, F.col("pm25_mean"))
    dry_day_pm25 = F.when(rain_mm == 0, F.col("pm25_mean"))
    monthly_df = daily_df.groupBy("site", F.month("reading_date").alias("month")).agg(
        F.try_divide(F.sum("pm25_sum"), F.sum("n_values")).alias("level"),
        F.sum(wet_day_pm25).alias("wet_sum"),
        F.count(wet_day_pm25).alias("wet_days"),
        F.sum(dry_day_pm25).alias("dry_sum"),
        F.count(dry_day_pm25).alias("dry_days"),
        F.sum("evenings").alias("evenings"),
        F.sum("evenings_over").alias("evenings_over"),
    )

    wet_mean = F.try_divide(F.sum("wet_sum"), F.sum("wet_days"))
    dry_mean = F.try_divide(F.sum("dry_sum"), F.sum("dry_days"))
    return (
        monthly_df.groupBy("site")
        .agg(
            lowest_by("month", "level").alias("best_month"),
            highest_by("month", "level").alias("worst_month"),
            F.try_divide(F.max("level"), F.min("level")).alias("seasonal_ratio"),
            F.try_divide(wet_mean, dry_mean).alias("wet_dry_ratio"),
            percent(F.sum("evenings_over"), F.sum("evenings")).alias(
                "evening_pct_over"
            ),
        )
        .filter(F.col("best_month").isNotNull())
    )
