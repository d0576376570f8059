"""Check that task sizes are reduced for large feeds and left unchanged for small ones."""

from __future__ import annotations

from unittest import mock

import pytest

from airshed.queries import cleaning, network
from airshed.sources import sizing
from airshed.storage.lake import HadoopPath
from tests.helpers import make_sensor_row, write_data_dir

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def mock_input_size(n_bytes: int):
    return mock.patch.object(HadoopPath, "matched_size", return_value=n_bytes)


@pytest.mark.parametrize("query", [cleaning.sensor_clean, network.duplicate_key_report])
def test_larger_feed_increases_partition_count_not_size(spark, tmp_path, query):
    session = spark.newSession()
    data_dir = write_data_dir(tmp_path, sensor_readings=[make_sensor_row(1)])
    for gigabytes, partitions in [(1, 256), (6, 1536), (1, 1536)]:
        with mock_input_size(gigabytes << 30):
            assert query(session, data_dir).count() == 1
        assert [
            int(session.conf.get(key))
            for key in (MAX_PARTITION_BYTES_KEY, INITIAL_PARTITION_NUM_KEY)
        ] == [8 << 20, partitions]


def test_tuning_skips_small_feeds_and_respects_opt_out_and_lower_limits(
    spark, tmp_path
):
    session = spark.newSession()
    data_dir = write_data_dir(tmp_path)
    sizing.tune_task_sizes(session, f"{data_dir}/*.parquet")
    with mock_input_size(1 << 30):
        session.conf.set(sizing.ENABLED_KEY, False)
        sizing.tune_task_sizes(session, data_dir)
        assert (
            session.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
            and session.conf.get(INITIAL_PARTITION_NUM_KEY, None) is None
        )
        session.conf.unset(sizing.ENABLED_KEY)
        session.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
        sizing.tune_task_sizes(session, data_dir)
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"
