"""Audit reports for the rows and values that cleaning drops, nulls out or flags.

All steps are counted together with conditional aggregates to avoid running one job per step.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airshed.cleaning.sensors import lookup_failed, parse_polls
from airshed.cleaning.stations import (
    MAIN_MEASURES,
    is_main_station_valid,
    unpivot_stations,
    unpivot_stations_unclipped,
)
from airshed.feeds import SENSOR_LIMITS, STATION_LIMITS, STATION_PAIR_SERIES
from airshed.functions import ColumnOrName, as_column
from airshed.functions.numeric import UNLIMITED, percent
from airshed.functions.parsing import parse_timestamp
from airshed.functions.rolling import FROZEN_WINDOW_SIZE, is_frozen
from airshed.operators.ranking import first_per_key
from airshed.operators.series import with_lookback_columns


class CleaningStep(NamedTuple):
    """A cleaning step and its row counts. ``affected`` defaults to the number of rows removed."""

    name: str
    before: ColumnOrName
    after: ColumnOrName
    affected: str | None = None


def build_step_report(
    steps: Sequence[CleaningStep], raw_counts: DataFrame, clean_counts: DataFrame
) -> DataFrame:
    """Build a report with one row per step from two single-row DataFrames of named counts."""
    combined = raw_counts.unionByName(clean_counts, allowMissingColumns=True)
    counts = combined.agg(*[F.max(name).alias(name) for name in combined.columns])

    step_structs = []
    for step_no, step in enumerate(steps, start=1):
        before = as_column(step.before)
        after = as_column(step.after)
        removed = before - after
        step_structs.append(
            F.struct(
                F.lit(step_no).alias("step_no"),
                F.lit(step.name).alias("step"),
                before.alias("rows_before"),
                after.alias("rows_after"),
                removed.alias("removed"),
                F.coalesce(F.bround(percent(removed, before), 2), F.lit(0.0)).alias(
                    "pct_removed"
                ),
                (F.col(step.affected) if step.affected else removed).alias("affected"),
            )
        )
    return counts.select(F.inline(F.array(*step_structs)))


def audit_poll_cleaning(polls: DataFrame, silver_readings: DataFrame) -> DataFrame:
    """Audit the ten steps from raw polls to Silver. Polls with a null location count as one sensor."""
    has_timestamp = F.col("created_at").isNotNull()
    is_valid = has_timestamp & ~lookup_failed()
    null_location_timestamp = F.when(
        is_valid & F.col("sensor_location").isNull(), F.col("created_at")
    )
    raw_counts = parse_polls(polls).agg(
        F.count("*").alias("raw"),
        F.count_if(has_timestamp).alias("timed"),
        F.count_if(is_valid).alias("found"),
        F.count_distinct(null_location_timestamp).alias("nameless"),
        *[
            F.count_if(is_valid & ~F.isnan(name) & ~F.col(name).between(*limits)).alias(
                name
            )
            for name, limits in SENSOR_LIMITS.items()
        ],
    )
    clean_counts = silver_readings.agg(
        F.count("*").alias("named"),
        F.count_if(F.col("sensor_frozen") == 1).alias("frozen"),
    )
    unique_count = F.col("named") + F.col("nameless")
    steps = [
        CleaningStep("bad_time", "raw", "timed"),
        CleaningStep("not_found", "timed", "found"),
        *[
            CleaningStep(f"range_{name}", "found", "found", name)
            for name in SENSOR_LIMITS
        ],
        CleaningStep("duplicate", "found", unique_count),
        CleaningStep("frozen", unique_count, unique_count, "frozen"),
        CleaningStep("no_sensor", unique_count, "named"),
    ]
    return build_step_report(steps, raw_counts, clean_counts)


def _flag_duplicate_and_frozen_rows(sheets: DataFrame) -> DataFrame:
    """Return PM2.5 readings in long format with ``is_repeat`` and ``is_frozen`` flags."""

    def build_flags(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_frozen": is_frozen("pm25", window),
            "is_repeat": F.lag("measured_at")
            .over(window)
            .eqNullSafe(F.col("measured_at")),
        }

    readings = unpivot_stations(sheets, ["pm25"])
    series = STATION_PAIR_SERIES.measured_on(readings, row_id="sheet_row_id")
    return with_lookback_columns(
        readings,
        series,
        FROZEN_WINDOW_SIZE - 1,
        build_flags,
        "sheet_row_id",
        series.few_copies,
    )


def audit_sheet_cleaning(sheets: DataFrame) -> DataFrame:
    """Audit the five steps from raw sheet rows to cleaned hourly readings for both stations."""
    has_timestamp = F.col("measured_at").isNotNull()
    raw_counts = sheets.withColumn("measured_at", parse_timestamp("sheet_time")).agg(
        F.count("*").alias("raw"),
        F.count_if(has_timestamp).alias("timed"),
        F.count_if(has_timestamp & is_main_station_valid()).alias("valid"),
    )
    clean_counts = _flag_duplicate_and_frozen_rows(sheets).agg(
        F.count("*").alias("stacked"),
        F.count_if("is_frozen").alias("frozen"),
        F.count_if(~F.col("is_repeat")).alias("unique"),
    )
    steps = [
        CleaningStep("bad_time", "raw", "timed"),
        CleaningStep("status_a", "timed", "valid"),
        CleaningStep("stack", "stacked", "stacked"),
        CleaningStep("frozen", "stacked", "stacked", "frozen"),
        CleaningStep("duplicate", "stacked", "unique"),
    ]
    return build_step_report(steps, raw_counts, clean_counts)


def count_clipped_values(sheets: DataFrame) -> DataFrame:
    """Count values outside the physical limits per site, station and measure, omitting zero counts."""
    measure_counts = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n_values"),
            F.count_if(F.col(name) < low).alias("n_below"),
            F.count_if(F.col(name) > high).alias("n_above"),
        )
        for name, (low, high) in STATION_LIMITS.items()
        if (low, high) != UNLIMITED
    ]
    return (
        unpivot_stations_unclipped(sheets)
        .groupBy("site", "station")
        .agg(F.array(*measure_counts).alias("measures"))
        .select("site", "station", F.inline("measures"))
        .withColumn("n_clipped", F.col("n_below") + F.col("n_above"))
        .filter(F.col("n_clipped") > 0)
    )


def profile_nulls(
    sheets: DataFrame, measures: Sequence[str] = MAIN_MEASURES
) -> DataFrame:
    """Clean both stations' readings and return null counts and percentages per site and measure."""
    unpivoted = unpivot_stations(sheets, measures)
    deduplicated = first_per_key(unpivoted, STATION_PAIR_SERIES.instant, "sheet_row_id")
    return count_nulls(deduplicated, measures)


def count_nulls(
    readings: DataFrame, measures: Sequence[str] = MAIN_MEASURES
) -> DataFrame:
    """Return null counts and percentages per site and measure for already cleaned readings."""
    null_counts = [F.count_if(F.col(name).isNull()).alias(name) for name in measures]
    return (
        readings.groupBy("site")
        .agg(F.count("*").alias("n_rows"), *null_counts)
        .unpivot(["site", "n_rows"], list(measures), "measure", "n_null")
        .select("site", "measure", "n_rows", "n_null")
        .withColumn("pct_null", percent("n_null", "n_rows"))
    )
