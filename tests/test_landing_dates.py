"""Test that Bronze ingestion shuffles rows only when it substantially reduces the file count."""

from __future__ import annotations

from unittest import mock

import pytest

from airshed.feeds import SENSOR
from airshed.plans import bronze


@pytest.mark.parametrize(("day", "gathered"), [("id div 10", False), ("id % 10", True)])
def test_writes_one_file_per_date_regardless_of_input_order(spark, lake, day, gathered):
    landed_at = (
        f"TIMESTAMP_NTZ '2024-01-01 00:00:00' + ({day}) * INTERVAL '1' DAY AS landed_at"
    )
    raw_df = spark.range(0, 100, 1, 10).selectExpr("id AS reading_id", landed_at)
    with mock.patch.object(
        bronze, "by_landing_date", wraps=bronze.by_landing_date
    ) as spy:
        bronze.land_rows(lake, SENSOR, raw_df, "collector")
    assert spy.call_args.args[1] is gathered
    bronze_df = bronze.BronzeSnapshot(lake).rows[SENSOR]
    assert (bronze_df.count(), len(bronze_df.inputFiles())) == (100, 10)
