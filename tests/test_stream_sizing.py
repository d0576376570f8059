"""Tests that a stream processing a large backlog uses tasks as small as those of a batch job."""

from __future__ import annotations

from unittest import mock

from airshed.cleaning.sensors import get_polled_days, validate_polls
from airshed.queries import live
from airshed.storage.lake import HadoopPath
from airshed.streaming.landing import DeduplicatedReadings
from tests.helpers import at, make_sensor_row, make_sensor_df, write_data_dir


def test_micro_batch_partition_size_is_tuned_to_backlog_size(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, sensor_readings=[make_sensor_row(1)])
    partition_sizes = []

    def record_partition_size(_job, _increment, polls_df) -> None:
        partition_sizes.append(
            polls_df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        )

    with (
        mock.patch.object(HadoopPath, "matched_size", return_value=1 << 30),
        mock.patch.object(DeduplicatedReadings, "apply", record_partition_size),
    ):
        live.stream_sensor_dedup(spark.newSession(), data_dir)
    assert partition_sizes == [str(8 << 20)]


def test_polled_days_match_validated_readings(spark):
    timestamps = [
        at(),
        at(hours=5),
        "2024-02-29T23:59:59.5",
        "2023-02-29 00:00:00",
        "soon",
        None,
    ]
    rows = [
        *(make_sensor_row(n, ts) for n, ts in enumerate(timestamps)),
        make_sensor_row(9, at(days=3), sensor=None),
    ]
    polls_df = make_sensor_df(spark, rows)
    expected = {
        (r.sensor_location, r.created_at.date())
        for r in validate_polls(polls_df).collect()
    }
    assert (
        sorted(get_polled_days(polls_df).collect()) == sorted(expected)
        and len(expected) == 2
    )
