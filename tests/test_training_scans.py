"""Tests that raw sheets are cleaned once per model, regardless of how often its features read them."""

from __future__ import annotations

from unittest import mock

import pytest

from airshed.model import boosting
from airshed.queries import model
from airshed.queries.inputs import clean_hours
from tests import awkward
from tests.helpers import write_data_dir

QUERIES = [
    model.pm25_prediction_preview,
    model.gold_model_train,
    model.leak_free_model_train,
    model.pm25_temporal_holdout,
]


@pytest.mark.parametrize("query", QUERIES)
def test_each_hourly_row_is_cleaned_once(spark, tmp_path, query):
    data_dir = write_data_dir(
        tmp_path, station_sheets=awkward.generate_training_sheet_rows()[:200]
    )
    hourly_df = clean_hours(spark, data_dir)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    with (
        mock.patch.object(
            model,
            "clean_hours",
            lambda *_: hourly_df.mapInArrow(count_rows, hourly_df.schema),
        ),
        mock.patch.object(boosting, "fit", side_effect=InterruptedError),
        pytest.raises(InterruptedError),
    ):
        query(spark, data_dir)
    assert row_counter.value == hourly_df.count()
