"""Test that sketches and samples match exact results within their stated error bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from airshed.analytics import estimates
from airshed.queries import network, sensors, render_sql, stations
from tests.helpers import collect_records, run_sql


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def compute_exact_result(query_name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(render_sql(query_name), data_dir).to_pandas()


def truncate_to_month(timestamps: pd.Series) -> pd.Series:
    return timestamps.map(lambda ts: ts.date().replace(day=1))


def assert_near_rank(
    values: pd.Series, estimate: float, p: float, error: float
) -> None:
    assert (values < estimate).sum() <= (p + error) * len(values) + 1
    assert (values <= estimate).sum() >= (p - error) * len(values) - 1


def test_sensor_quartiles(spark, data_dir):
    groups = (
        compute_exact_result("sensor_clean", data_dir)
        .dropna(subset="pm25")
        .groupby("sensor_location")
    )
    actual = collect_records(sensors.approx_sensor_quartiles(spark, data_dir))
    assert len(actual) == groups.ngroups
    for row in actual:
        values = groups.get_group(row["sensor_location"]).pm25
        assert row["n_values"] == len(values)
        assert (row["pm25_min"], row["pm25_max"]) == (values.min(), values.max())
        for name, p in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_near_rank(values, row[name], p, error=0.01)


def test_monthly_quantiles(spark, data_dir):
    hourly_readings = compute_exact_result("station_clean", data_dir)
    monthly_groups = hourly_readings.groupby(
        truncate_to_month(hourly_readings.measured_at)
    )
    actual = collect_records(stations.approx_monthly_quantiles(spark, data_dir))
    assert (
        len(actual)
        == (monthly_groups[list(estimates.SUMMARY_MEASURES)].count() > 0).sum().sum()
    )
    for row in actual:
        values = monthly_groups.get_group(row["month_start"])[row["measure"]].dropna()
        assert row["n_values"] == len(values)
        assert (row["minimum"], row["maximum"]) == (values.min(), values.max())
        for name, p in {"p50": 0.5, "p75": 0.75}.items():
            assert_near_rank(values, row[name], p, error=0.001)


def test_network_coverage(spark, data_dir):
    polls = compute_exact_result("sensor_light_load", data_dir).dropna(
        subset=["created_at", "sensor_location"]
    )
    timestamps = polls.created_at
    monthly_groups = polls.assign(hour=timestamps.dt.floor("h")).groupby(
        truncate_to_month(timestamps)
    )
    actual = collect_records(network.approx_network_coverage(spark, data_dir))
    assert len(actual) == monthly_groups.ngroups
    for row in actual:
        group = monthly_groups.get_group(row["month_start"])
        sensor_hours = len(group.drop_duplicates(["sensor_location", "hour"]))
        assert row["n_rows"] == len(group)
        assert row["n_sensors"] == pytest.approx(
            group.sensor_location.nunique(), rel=0.05, abs=2
        )
        assert row["n_sensor_hours"] == pytest.approx(sensor_hours, rel=0.05, abs=2)


def test_coverage_is_unaffected_by_duplicates_and_partitioning(spark):
    readings_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "string(id) AS sensor_location",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS created_at",
    )
    (baseline,) = collect_records(
        estimates.estimate_network_coverage(readings_df).drop("n_rows")
    )
    assert baseline["n_sensors"] == pytest.approx(30_000, rel=0.05)
    for variant_df in (readings_df.union(readings_df), readings_df.repartition(7)):
        assert collect_records(
            estimates.estimate_network_coverage(variant_df).drop("n_rows")
        ) == [baseline]


def assert_representative_sample(
    sample: pd.DataFrame, population: pd.DataFrame, size: int, error: float
):
    assert sample.sheet_row_id.nunique() == len(sample) == min(size, len(population))
    assert len(sample.merge(population)) == len(sample)
    median_time = population.measured_at.median()
    for column_name in ("season", "site", "is_early"):
        sample_proportions, population_proportions = (
            df.assign(is_early=df.measured_at <= median_time)[column_name].value_counts(
                normalize=True
            )
            for df in (sample, population)
        )
        assert (
            sample_proportions.sub(population_proportions, fill_value=0).abs().max()
            <= error
        )


def test_scatter_sample(spark, data_dir):
    population = compute_exact_result("station_light_load", data_dir).query(
        "pm25 < 100"
    )
    sample = stations.scatter_sample(spark, data_dir).toArrow().to_pandas()
    assert_representative_sample(sample, population, size=800, error=0.08)


def test_stratified_sample(spark, data_dir):
    population = compute_exact_result("station_light_load", data_dir).query(
        "pm25 < 100"
    )
    sample = stations.seasonal_stratified_sample(spark, data_dir).toArrow().to_pandas()
    for season, stratum in population.groupby("season"):
        assert_representative_sample(
            sample[sample.season == season], stratum, size=200, error=0.16
        )
