"""Gold layer: aggregates of the Silver tables, published as a JSON document for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.analytics import pollutants, sensors, stations
from airshed.feeds import SENSOR, STATION
from airshed.functions.calendar import HOURS, MONTH_LABELS, SEASON_LABELS, month_label
from airshed.model.boosting import BoostingConfig
from airshed.operators.frames import densify_axis
from airshed.plans.sections import (
    Section,
    flatten_metrics,
    load_points,
    publish,
    store_points,
)
from airshed.plans.silver import load_available_silver
from airshed.plans.training import GOLD_REPORT, train_model
from airshed.storage.lake import Lake, timestamp
from airshed.storage.tables import MissingTableError, Workspace

# Axis and legend labels for the dashboard.
LABELS = {
    "months": MONTH_LABELS,
    "seasons": SEASON_LABELS,
    "measures": {
        "pm25": "PM2.5 µg/m³",
        "no2": "NO2 µg/m³",
        "co": "CO ppm",
        "o3": "O3 µg/m³",
        "so2": "SO2 µg/m³",
        "rain": "Chuva mm",
    },
}


def build_sensor_sections(partials_df: DataFrame) -> list[Section]:
    """Build site summaries and per-sensor metrics from ``compute_hourly_partials`` output."""
    hourly_df = sensors.roll_up(partials_df, "sensor_location", "hour")
    return [
        Section(
            "sensor_summary",
            sensors.roll_up(partials_df, "site"),
            subject="site",
            figures=["total", "aqi_mean", "aqi_max", "pm25_mean"],
            labels=["sensors"],
            digits=None,
        ),
        Section(
            "sensor_stats",
            sensors.roll_up(partials_df, "sensor_location"),
            subject="sensor_location",
            figures=["records", "aqi_mean", "aqi_max", "pm25_mean"],
        ),
        Section(
            "sensor_hourly_profile",
            densify_axis(
                hourly_df, ["sensor_location"], "hour", HOURS, {"aqi_mean": 0.0}
            ),
            subject="sensor_location",
            axes=["hour"],
            figures=["aqi_mean"],
        ),
    ]


def build_station_sections(hourly_df: DataFrame) -> list[Section]:
    """Build the sections of each site's station dashboard page."""
    return [
        Section(
            "station_summary",
            stations.compute_site_totals(hourly_df),
            subject="site",
            figures=["total", "pm25_mean", "pm25_max", "pm25_std"],
            digits=None,
        ),
        Section(
            "monthly_pm25_profile",
            stations.compute_monthly_profile(hourly_df),
            subject="site",
            axes=["month"],
            labels=["month_label"],
            figures=["pm25_mean", "pm25_p75", "pm25_max"],
            digits=None,
        ),
        Section(
            "seasonal_hourly_profile",
            stations.compute_diurnal_profile(hourly_df, "season"),
            subject="site",
            axes=["season", "hour"],
            figures=["pm25_mean"],
        ),
        Section(
            "hour_month_heatmap",
            stations.build_heatmap_cells(hourly_df),
            subject="site",
            axes=["hour", "month"],
            figures=["pm25_mean"],
        ),
        Section(
            "rain_effect",
            stations.compute_pm25_by_rain_class(hourly_df),
            subject="site",
            axes=["bin_no"],
            labels=["bin_label"],
            figures=["pm25_mean"],
        ),
        Section(
            "pollutant_correlation_matrix",
            pollutants.compute_correlations(hourly_df),
            subject="site",
            axes=["measure_a", "measure_b"],
            figures=["r"],
            digits=3,
        ),
        Section(
            "monthly_exceedance",
            stations.compute_exceedance_rates(hourly_df).withColumn(
                "month_label", month_label("month")
            ),
            subject="site",
            axes=["month"],
            labels=["month_label"],
            figures=["pct_over"],
        ),
    ]


def build_gold(
    lake: Lake, fmt: str = "parquet", boosting_config: BoostingConfig | None = None
) -> dict:
    """Aggregate Silver, publish the document to Gold and the dashboard, and return the run report.

    Raises ``MissingTableError`` if station Silver is missing, and skips the sensor sections if
    sensor Silver is missing. If ``boosting_config`` is given, also trains a model and includes its
    metrics in the document.
    """
    silver_tables = load_available_silver(lake, fmt)
    if STATION not in silver_tables:
        raise MissingTableError(
            f"Gold needs the station Silver table under {lake.silver.path}"
        )
    sections = build_station_sections(silver_tables[STATION].rows)
    with Workspace(lake.spark, "gold") as workspace:
        if SENSOR in silver_tables:
            sections += build_sensor_sections(
                workspace.keep(
                    sensors.compute_hourly_partials(silver_tables[SENSOR].rows)
                )
            )
        points = store_points(sections, lake.gold / "points")

    model_report = (
        train_model(lake, silver_tables[STATION].rows, boosting_config)
        if boosting_config
        else None
    )
    model_fields = {"model": model_report} if model_report else {}
    output_paths = [lake.gold / "aggregates.json", lake.dashboard / "gold.json"]
    header = {"labels": LABELS, **model_fields}
    report = {
        "run_at": timestamp(),
        "silver_rows": {feed: table.n_rows for feed, table in silver_tables.items()},
        "documents": publish(
            points, header, lake.gold / "aggregates.parts", output_paths
        ),
        **model_fields,
    }
    (lake.gold / GOLD_REPORT).write_json(report)
    return report


def load_gold_metrics(lake: Lake) -> DataFrame:
    """Load all unrounded metrics underlying the published Gold document."""
    return flatten_metrics(load_points(lake.gold / "points"))
