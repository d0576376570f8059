"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from airshed import cli
from airshed.feeds import FEEDS
from airshed.queries import render_sql
from airshed.session import run_concurrently
from airshed.sources.tables import FEED_TABLES, SENSOR_READINGS, STATION_SHEETS
from airshed.storage.lake import Lake
from airshed.streaming.landing import ValidatedReadings
from airshed.streaming.rollups import SmokeAlerts
from airshed.streaming.sensors import CurrentConditions, StuckSensorAlerts
from tests.helpers import (
    assert_same_table,
    at,
    column,
    make_sensor_row,
    run_sql,
    make_sheet_row,
    write_rows,
)

# Maps each stream to the query whose SQL defines its expected final output.
REFERENCE_QUERIES = {
    "screened_readings": "stream_sensor_clean",
    "unique_readings": "sensor_clean",
    "hourly_means": "stream_hourly_means",
    "current_conditions": "stream_current_conditions",
    "frozen_alerts": "stream_frozen_alerts",
    "smoke_alerts": "stream_dry_season_alerts",
}


def feed_in_pieces(name: str, lake: Lake, data_dir: str, pieces: int = 3) -> DataFrame:
    """Split the feed into batches and restart the job for each one, replaying the second batch."""
    job = cli.STREAMS[name](lake)
    source_table = pq.read_table(FEED_TABLES[job.feed].path(data_dir))
    source_table = source_table.sort_by(source_table.column_names[0])
    batch_size = source_table.num_rows // pieces + 1
    input_dir = Path(lake.root.path, "inbox", name)
    input_dir.mkdir(parents=True)
    for batch_id in range(pieces):
        pq.write_table(
            source_table.slice(batch_id * batch_size, batch_size),
            input_dir / f"{batch_id}.parquet",
        )
        output_df = cli.STREAMS[name](lake).drain(str(input_dir))
        if batch_id == 1:
            # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
            for commit_file in ("1", ".1.crc"):
                Path(job.folder.path, "checkpoint", "commits", commit_file).unlink()
    return output_df


@pytest.fixture(scope="module")
def stored(spark, awkward_data, tmp_path_factory) -> dict[str, DataFrame]:
    lake = Lake(spark, str(tmp_path_factory.mktemp("streams")))
    jobs = {
        name: partial(feed_in_pieces, name, lake, awkward_data) for name in cli.STREAMS
    }
    return run_concurrently(spark, jobs)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_restarts_and_replays_do_not_drop_or_duplicate_rows(stored, awkward_data, name):
    assert_same_table(
        stored[name], run_sql(render_sql(REFERENCE_QUERIES[name]), awkward_data)
    )


@pytest.mark.parametrize("feed", FEEDS)
def test_raw_rows_land_unchanged(spark, stored, awkward_data, feed):
    landed_df = stored[f"{feed}_landing"].drop("partition_date")
    assert_same_table(landed_df, FEED_TABLES[feed].read(spark, awkward_data))


def test_stream_reads_source_table_stored_as_directory(lake, tmp_path):
    table_path = SENSOR_READINGS.path(str(tmp_path))
    for part_index in range(2):
        write_rows(
            f"{table_path}/part-{part_index}.parquet",
            SENSOR_READINGS,
            [make_sensor_row(part_index)],
        )
    assert ValidatedReadings(lake).drain(table_path).count() == 2


def test_stuck_readings_spanning_batches_alert_once(lake, tmp_path):
    stuck_rows = [make_sensor_row(10 * n, at(days=n)) for n in range(14)]
    late_row = make_sensor_row(45, at(hours=1), aqi=99.0)
    for batch_id, batch in enumerate(
        [stuck_rows[:5], [late_row, *stuck_rows[5:7]], stuck_rows[7:]]
    ):
        write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", SENSOR_READINGS, batch)
        alerts_df = StuckSensorAlerts(lake).drain(str(tmp_path / "inbox"))
        assert alerts_df.collect() == (
            [("s", at(days=5), at(), 50, 10)] if batch_id else []
        )


def test_batch_does_not_rewrite_state_of_other_sensors(lake, tmp_path):
    batches = [
        [make_sensor_row(n, sensor=f"sensor {n}") for n in range(30)],
        [make_sensor_row(99, at(hours=1), "sensor 0")],
    ]
    for batch_id, batch in enumerate(batches):
        write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", SENSOR_READINGS, batch)
        StuckSensorAlerts(lake).drain(str(tmp_path / "inbox"))
    state_dir = StuckSensorAlerts(lake).folder / "last_readings"
    assert (
        len(state_dir.glob("*/copy=a0")) > 8 and len(state_dir.glob("*/copy=b0")) == 1
    )


def test_alert_is_retracted_when_earlier_duplicate_arrives(lake, tmp_path):
    august = at(days=220)
    for row_id, pm25, expected_pm25_max in [(2, 80, [80]), (3, 5, [80]), (1, 25, [])]:
        row = make_sheet_row(row_id, august, a_pm25=pm25)
        write_rows(tmp_path / "inbox" / f"{row_id}.parquet", STATION_SHEETS, [row])
        assert (
            column(SmokeAlerts(lake).drain(str(tmp_path / "inbox")), "pm25_max")
            == expected_pm25_max
        )


def test_late_reading_does_not_overwrite_newer_reading(lake, tmp_path):
    rows = [
        make_sensor_row(5, at(hours=2)),
        make_sensor_row(1, at(hours=1)),
        make_sensor_row(4, at(hours=2)),
        make_sensor_row(9, None),
    ]
    for batch_id, row in enumerate(rows):
        write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", SENSOR_READINGS, [row])
    options = [
        "--lake",
        lake.root.path,
        "--source",
        f"{tmp_path}/inbox",
        "--files-per-batch",
        "1",
    ]
    assert cli.main(["stream", "current_conditions", *options]) == 0
    assert column(CurrentConditions(lake).read(), "reading_id") == [4]
