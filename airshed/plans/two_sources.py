"""Standalone job that cleans, saves and cross-checks both feeds without a data lake."""

from __future__ import annotations

import time
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.analytics.comparison import compare_extreme_hours
from airshed.cleaning import accounting
from airshed.cleaning.stations import clean_station_pair
from airshed.feeds import SENSOR, STATION, STATION_LIMITS, STATION_MEASURES
from airshed.operators.frames import create_local_df, round_float_columns
from airshed.plans.sections import (
    ALL_SITES,
    Section,
    flatten_metrics,
    load_points,
    publish,
    store_points,
)
from airshed.plans.silver import transform_to_silver
from airshed.session import run_concurrently
from airshed.storage.lake import HadoopPath, timestamp
from airshed.storage.tables import load_table, write_table

_POINTS_FOLDER = "cleaning_points"
_STEP_METRICS = ("rows_before", "rows_after", "removed", "pct_removed", "affected")


def _clean_feed(feed: str, raw: DataFrame, table: HadoopPath, fmt: str) -> dict:
    started_at = timestamp()
    timer_start = time.monotonic()
    if feed == SENSOR:
        clean_table = write_table(transform_to_silver(SENSOR, raw), table, fmt)
        audit_df, series_per_row = (
            accounting.audit_poll_cleaning(raw, clean_table.rows),
            1,
        )
    else:
        clean_table = write_table(clean_station_pair(raw), table, fmt)
        audit_df, series_per_row = accounting.audit_sheet_cleaning(raw), len(
            STATION_MEASURES
        )
    steps = [step.asDict() for step in sorted(audit_df.collect())]
    n_raw = steps[0]["rows_before"]
    n_clean = clean_table.n_rows
    return {
        "started_at": started_at,
        "n_raw": n_raw,
        "n_clean": n_clean,
        "pct_kept": 100 * n_clean / (n_raw * series_per_row) if n_raw else None,
        "total_removed": sum(step["removed"] for step in steps),
        "steps": steps,
        "output": clean_table.location.path,
        "seconds": round(time.monotonic() - timer_start, 3),
    }


def _build_site_sections(sheets_df: DataFrame, hourly_df: DataFrame) -> list[Section]:
    """Build per-site sections for clipped value counts (with their limits) and remaining nulls."""
    limits = F.coalesce(
        *[
            F.when(F.col("measure") == name, F.lit([float(low), float(high)]))
            for name, (low, high) in STATION_LIMITS.items()
        ]
    )
    return [
        Section(
            "station_clip_report",
            accounting.count_clipped_values(sheets_df).withColumn("limits", limits),
            subject="site",
            axes=["station", "measure"],
            labels=["limits"],
            figures=["n_clipped", "n_below", "n_above"],
        ),
        Section(
            "station_null_profile",
            accounting.count_nulls(hourly_df),
            subject="site",
            axes=["measure"],
            figures=["pct_null", "n_null"],
            digits=None,
        ),
    ]


def clean_sources(
    output_dir: HadoopPath,
    raw: Mapping[str, DataFrame],
    fmt: str = "parquet",
    cross_check: bool = True,
) -> dict:
    """Write each given feed's cleaned table to ``output_dir``, then write and return a report.

    The report audits every cleaning step. If both feeds are present and ``cross_check`` is set, it
    also compares the daily peak and low hours of the main stations and the sensors. The per-site
    sections grow with the network, so they are written but not returned.
    """
    table_paths = {feed: output_dir / f"{feed}_clean" for feed in raw}
    jobs = {
        feed: partial(_clean_feed, feed, raw[feed], table_paths[feed], fmt)
        for feed in raw
    }
    report = {"run_at": timestamp(), **run_concurrently(output_dir.spark, jobs)}
    if cross_check and SENSOR in raw and STATION in raw:
        main_station_df = load_table(table_paths[STATION], fmt).rows.filter(
            F.col("station") == "a"
        )
        comparison_df = compare_extreme_hours(
            main_station_df, load_table(table_paths[SENSOR], fmt).rows
        )
        report["cross_check"] = round_float_columns(comparison_df, 2).first().asDict()
    sections = []
    if STATION in raw:
        sections = _build_site_sections(
            raw[STATION], load_table(table_paths[STATION], fmt).rows
        )
    points = store_points(sections, output_dir / _POINTS_FOLDER)
    publish(
        points,
        report,
        output_dir / "cleaning_report.parts",
        [output_dir / "cleaning_report.json"],
    )
    return report


def get_audit_metrics(output_dir: HadoopPath, report: Mapping[str, dict]) -> DataFrame:
    """Return the cleaning metrics of a ``clean_sources`` report, one row per metric."""
    records = []
    for feed in report.keys() & {SENSOR, STATION}:
        metrics = {name: report[feed][name] for name in ("total_removed", "pct_kept")}
        for step in report[feed]["steps"]:
            metrics |= {f"{step['step']}/{name}": step[name] for name in _STEP_METRICS}
        key_fields = {"section": f"{feed}_cleaning_report", "subject": ALL_SITES}
        records += [
            key_fields | {"item": item, "value": value}
            for item, value in metrics.items()
        ]
    site_metrics = flatten_metrics(load_points(output_dir / _POINTS_FOLDER))
    summary_metrics = site_metrics.filter(F.col("item").rlike("/(n_clipped|pct_null)$"))
    return create_local_df(output_dir.spark, site_metrics.schema, records).union(
        summary_metrics
    )
