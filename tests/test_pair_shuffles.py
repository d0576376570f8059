"""Check that cleaning and auditing the station pair's sheets avoids unnecessary shuffles."""

from __future__ import annotations

import pytest

from airshed.cleaning.accounting import audit_sheet_cleaning
from airshed.cleaning.stations import clean_station_pair
from tests.helpers import at, column, make_sheet_df, make_sheet_row


@pytest.fixture
def sheets(spark):
    hours = [0, 1, 1, 2, 3, 4, 4, 5]
    return make_sheet_df(
        spark, [make_sheet_row(n, at(hours=h), a_pm25="7") for n, h in enumerate(hours)]
    )


def test_wide_rows_are_shuffled_only_by_block(sheets, capsys):
    hourly_df = clean_station_pair(sheets)
    hourly_df.explain()
    assert "hashpartitioning(measured_at" not in capsys.readouterr().out
    assert (
        column(hourly_df.filter("station = 'a'"), "sensor_frozen", "measured_at")
        == [0] * 4 + [1] * 2
    )


def test_small_duplicate_groups_are_not_split_into_blocks(sheets, capsys):
    audit_df = audit_sheet_cleaning(sheets)
    audit_df.explain()
    assert "sheet_row_id" not in "".join(
        line for line in capsys.readouterr().out.splitlines() if "shiftright" in line
    )
    assert column(audit_df.filter("step = 'duplicate'"), "removed") == [4]
