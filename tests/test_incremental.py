"""Test that incrementally updated tables match a full rebuild."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from airshed.analytics.stations import aggregate_site_days
from airshed.cleaning.stations import clean_main_station
from airshed.feeds import SENSOR, STATION
from airshed.plans.incremental import SensorSilver, StationDailyRollup
from airshed.plans.silver import transform_to_silver
from airshed.queries.inputs import read_raw_feeds
from airshed.storage.increments import CommitLog
from tests.helpers import (
    assert_same_table,
    at,
    column,
    make_sensor_row,
    make_sensor_df,
    make_sheet_df,
    make_sheet_row,
)

TABLES = {
    SENSOR: (SensorSilver, lambda raw_df: transform_to_silver(SENSOR, raw_df)),
    STATION: (
        StationDailyRollup,
        lambda raw_df: aggregate_site_days(clean_main_station(raw_df)),
    ),
}


@pytest.mark.parametrize("feed", TABLES)
def test_arbitrary_batches_match_rebuild_after_failure_and_replay(
    spark, lake, awkward_data, feed
):
    table_cls, rebuild = TABLES[feed]
    raw_df = read_raw_feeds(spark, awkward_data)[feed]
    is_early = F.xxhash64(raw_df.columns[0]) % 5 != 0

    table_cls(lake).apply("early", raw_df.filter(is_early))
    before_failure = table_cls(lake).read().toArrow()
    with mock.patch.object(CommitLog, "commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        table_cls(lake).apply("late", raw_df.filter(~is_early))
    assert_same_table(table_cls(lake).read(), before_failure)

    table_cls(lake).apply("late", raw_df.filter(~is_early))
    table_cls(lake).apply("early-again", raw_df.filter(is_early).limit(40))
    assert_same_table(table_cls(lake).read(), rebuild(raw_df))


def test_late_reading_rewrites_only_affected_partitions_across_weeks(spark, lake):
    weekly_rows = [make_sensor_row(100 + week, at(weeks=week)) for week in range(16)]
    late_row = make_sensor_row(1, at(weeks=7), aqi=99.0)
    table = SensorSilver(lake)
    table.apply("weekly", make_sensor_df(spark, weekly_rows))
    files_before = set(table.read().inputFiles())

    table.apply("late", make_sensor_df(spark, [late_row]))
    assert_same_table(
        table.read(),
        transform_to_silver(SENSOR, make_sensor_df(spark, [*weekly_rows, late_row])),
    )
    assert len(set(table.read().inputFiles()) - files_before) == 6


def test_catch_up_processes_only_new_rows(spark, lake):
    rows = [
        make_sheet_row(n, at(hours=n), landed_at=at(days=1, microseconds=n))
        for n in range(3)
    ]
    table = StationDailyRollup(lake)
    assert len(table.catch_up(make_sheet_df(spark, rows[:2]), increments=3)) == 2
    assert table.catch_up(make_sheet_df(spark, rows[:2])) == []
    (last_increment_id,) = table.catch_up(make_sheet_df(spark, rows))

    table.apply(
        last_increment_id, make_sheet_df(spark, [make_sheet_row(9, at(hours=9))])
    )
    assert column(table.read(), "n_rows") == [3]


def test_catch_up_ingests_late_arriving_rows(spark, lake):
    rows = [
        make_sheet_row(1, site="a"),
        make_sheet_row(2, site="b"),
        make_sheet_row(3, site="c", landed_at=at()),
    ]
    table = StationDailyRollup(lake)
    table.catch_up(make_sheet_df(spark, rows[:1]))
    table.catch_up(make_sheet_df(spark, rows))
    assert column(table.read(), "site", "site") == ["a", "b", "c"]
    assert table.catch_up(make_sheet_df(spark, rows)) == []


def test_hourly_increment_rewrites_only_its_date_partition(spark, lake):
    table = SensorSilver(lake)
    table.apply(
        "days",
        make_sensor_df(spark, [make_sensor_row(n, at(hours=n)) for n in range(100)]),
    )
    files_before = set(table.read().inputFiles())
    table.apply("hour", make_sensor_df(spark, [make_sensor_row(100, at(hours=100))]))
    (rewritten_file,) = set(table.read().inputFiles()) - files_before
    assert "=2024-01-05/" in rewritten_file


def test_calendar_columns_are_added_on_write(spark, lake):
    silver_df = transform_to_silver(
        SENSOR, make_sensor_df(spark, [make_sensor_row(1, at(hours=7))])
    )
    table = SensorSilver(lake).table
    staged = table.stage(
        silver_df.drop("year", "hour", "season", "hour_sin"), ["2024-01-01"]
    )
    assert_same_table(table.read_staged(staged), silver_df)
