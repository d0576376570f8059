"""Test that deduplication reuses the shuffle already required by the window functions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from airshed.feeds import SENSOR, SENSOR_SERIES
from airshed.operators.series import deduplicate_into_blocks
from airshed.plans.silver import transform_to_silver
from tests.helpers import at, column, make_sensor_row, make_sensor_df


def get_shuffle_keys(df, capsys) -> list[str]:
    df.explain()
    return re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)


def test_silver_shuffles_readings_only_by_block(spark, capsys):
    polls = [
        make_sensor_row(3),
        make_sensor_row(1),
        make_sensor_row(2, at(hours=1)),
        make_sensor_row(4, at(hours=1)),
        make_sensor_row(5, sensor="other"),
    ]
    silver_df = transform_to_silver(SENSOR, make_sensor_df(spark, polls))
    assert set(get_shuffle_keys(silver_df, capsys)) == {"_block", "sensor_location"}
    assert column(silver_df, "reading_id", "reading_id") == [1, 2, 5]


def test_skewed_keys_are_partially_deduplicated_before_shuffle(spark, capsys):
    created_at = F.expr(
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id % 2 * INTERVAL '1' HOUR"
    )
    duplicates_df = spark.range(100_000).withColumns(
        {"sensor_location": F.lit("s"), "created_at": created_at}
    )
    deduplicated_df = deduplicate_into_blocks(duplicates_df, SENSOR_SERIES, "id")
    deduplicated_df.explain()
    assert re.search("WindowGroupLimit.*Partial", capsys.readouterr().out)
    assert column(deduplicated_df, "id", "id") == [0, 1]
