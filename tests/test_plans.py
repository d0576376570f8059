"""Check that query plans scale: few scans, column pruning and no single-partition bottlenecks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.analytics.sensors import clock_window_features, compute_hourly_partials
from airshed.analytics.views import aggregate_selection_bands
from airshed.cleaning.sensors import add_sensor_features
from airshed.cleaning.stations import FEATURE_LOOKBACK_ROWS, clean_station_pair
from airshed.feeds import FEEDS, STATION, STATION_SERIES
from airshed.plans import gold
from airshed.plans.silver import transform_to_silver
from airshed.queries import catalogue, cleaning, network, riding, sensors, stations
from airshed.queries.inputs import clean_hours, load_clean_readings, read_raw_feeds
from airshed.storage.tables import materialise
from tests.helpers import column

TRANSFORMATIONS = [
    name
    for name in catalogue()
    if any(
        hasattr(module, name)
        for module in (cleaning, network, riding, sensors, stations)
    )
]

# Queries that need a second pass over a feed. All others read each feed once.
TWO_PASS_QUERIES = {
    "sensor_rejected_rows",
    "sensor_cleaning_report",
    "station_cleaning_report",
}

# HotSpot does not JIT-compile methods above this size in bytes; interpreting them is much slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with AQE and auto-broadcast disabled to mimic plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def find_file_scans(plan: str, table: str = "") -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


@pytest.mark.parametrize("name", TRANSFORMATIONS)
def test_queries_avoid_expensive_operators_and_redundant_scans(
    cluster, small_data, plan_of, name
):
    plan = plan_of(catalogue()[name](cluster, small_data))
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plan)
    for table in ("sensor_readings", "station_sheets", "landed_files"):
        assert len(find_file_scans(plan, table)) <= (
            2 if name in TWO_PASS_QUERIES else 1
        )
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in exchange_child


@pytest.mark.parametrize("feed", FEEDS)
def test_silver_scans_each_feed_once(cluster, small_data, plan_of, feed):
    assert (
        len(
            find_file_scans(
                plan_of(
                    transform_to_silver(feed, read_raw_feeds(cluster, small_data)[feed])
                )
            )
        )
        == 1
    )


def test_station_pair_scans_wide_rows_once(cluster, small_data, plan_of):
    plan = plan_of(clean_station_pair(read_raw_feeds(cluster, small_data)[STATION]))
    assert ["b_press" in scan for scan in find_file_scans(plan)] == [True, False]


def test_scan_uses_column_pruning_and_predicate_pushdown(cluster, small_data, plan_of):
    (scan,) = find_file_scans(plan_of(stations.monthly_exceedance(cluster, small_data)))
    read_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert read_columns == [
        "sheet_row_id",
        "site",
        "sheet_time",
        "a_pm25",
        "a_pm25_status",
    ]
    assert "EqualTo(a_pm25_status,Ok)" in scan


@pytest.mark.parametrize(
    "name", ["sheet_wide_to_long", "station_clip_report", "station_clean"]
)
def test_wide_row_codegen_stays_below_huge_method_limit(
    cluster, small_data, plan_of, name
):
    code = plan_of(catalogue()[name](cluster, small_data), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < HUGE_METHOD_LIMIT
    )


def test_partial_deduplication_runs_before_shuffle(cluster, small_data, plan_of):
    plan = plan_of(cleaning.sensor_clean(cluster, small_data))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("features", [add_sensor_features, clock_window_features])
@pytest.mark.parametrize("seconds_apart", ["60", "0.1", "0.000001"])
def test_single_sensor_does_not_cause_partition_skew(cluster, seconds_apart, features):
    time = F.expr(
        f"TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL '{seconds_apart}' SECOND"
    )
    readings = cluster.range(200_000).withColumns(
        {"sensor_location": F.lit("only"), "created_at": time, "aqi": F.lit(1.0)}
    )
    partition_counts = features(readings).groupBy(F.spark_partition_id()).count()
    assert max(column(partition_counts, "count")) < 200_000 / 4


def test_few_station_rows_are_at_block_boundaries_with_many_shuffle_partitions(
    spark, sample_data
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    blocks = STATION_SERIES.with_blocks(clean_hours(session, sample_data)).groupBy(
        "site", "_block"
    )
    sizes = column(blocks.count(), "count")
    assert sum(min(size, 2 * FEATURE_LOOKBACK_ROWS) for size in sizes) < sum(sizes) / 5


def test_gold_scans_readings_once_and_summary_uses_no_window(
    cluster, small_data, plan_of
):
    partials = materialise(
        compute_hourly_partials(load_clean_readings(cluster, small_data)), "partials"
    )
    assert not any(
        find_file_scans(plan_of(s.rows), "sensor_readings")
        for s in gold.build_sensor_sections(partials)
    )
    summary, *_ = gold.build_station_sections(
        materialise(clean_hours(cluster, small_data), "hours")
    )
    assert "Window" not in plan_of(summary.rows)


def test_band_row_count_is_bounded_per_month_selection(spark):
    hourly_df = spark.range(50_000).selectExpr(
        "'town' AS site",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS measured_at",
        "id / 100 AS pm25",
    )
    selections_df = spark.range(50).selectExpr(
        "'town' AS site", "int(4 * id + 2) AS months"
    )
    assert 0 < aggregate_selection_bands(selections_df, hourly_df).count() <= 50 * 100
