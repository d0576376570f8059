"""Test cleaning and features against hand-computed results. All data, valid or not, is synthetic."""

from __future__ import annotations

import math

import pytest

from airshed.cleaning import accounting, sensors, stations
from tests.helpers import (
    START,
    at,
    column,
    make_sensor_row,
    make_sensor_df,
    collect_records,
    make_sheet_df,
    make_sheet_row,
)


@pytest.fixture(scope="module")
def dirty_polls(spark):
    return make_sensor_df(
        spark,
        [
            make_sensor_row(1, aqi_category="não encontrado"),
            make_sensor_row(
                2, aqi=501.0, pm25=math.nan, aqi_category=None, temperature=" 21 °C "
            ),
            make_sensor_row(3, "2024-01-01T00:00:00.000", aqi=math.inf),
            make_sensor_row(
                4, sensor="S", temperature="23,5°C", humidity="255%", wind_speed="200"
            ),
            make_sensor_row(5, "yesterday"),
            make_sensor_row(6, sensor=None),
            make_sensor_row(7, sensor=None),
        ],
    )


class TestSensors:
    def test_cleaning_filters_invalid_rows_before_deduplicating(self, dirty_polls):
        clean_df = sensors.clean_polls(dirty_polls).orderBy("reading_id")
        actual_df = clean_df.select(
            "reading_id", "aqi", "pm25", "temperature", "humidity", "wind_speed"
        )
        assert actual_df.collect() == [
            (2, None, None, 21, 60, 5),
            (4, 10, 2.5, None, None, 200),
        ]

    def test_light_load_keeps_all_rows_and_skips_range_checks(self, dirty_polls):
        rows = collect_records(sensors.type_polls(dirty_polls), "reading_id")
        assert len(rows) == 7
        assert (rows[1]["aqi"], rows[1]["pm25"], rows[3]["humidity"]) == (
            501,
            None,
            255,
        )
        assert rows[4]["created_at"] is None

    def test_every_rejected_row_has_a_reason(self, dirty_polls):
        rejected_df = sensors.get_rejected_polls(dirty_polls).orderBy("reading_id")
        assert rejected_df.select(
            "reading_id", "reason", "kept_reading_id"
        ).collect() == [
            (1, "not_found", None),
            (3, "duplicate", 2),
            (5, "bad_time", None),
            (6, "no_sensor", None),
            (7, "no_sensor", None),
        ]

    def test_audit_reports_counts_for_each_step(self, dirty_polls):
        silver_df = sensors.add_sensor_features(sensors.clean_polls(dirty_polls))
        steps = collect_records(
            accounting.audit_poll_cleaning(dirty_polls, silver_df), "step_no"
        )
        assert [step["rows_after"] for step in steps] == [6, 5, 5, 5, 5, 5, 5, 3, 3, 2]
        assert [step["affected"] for step in steps] == [1, 1, 2, 0, 0, 1, 0, 2, 0, 1]
        assert steps[0]["pct_removed"] == 14.29

    def test_features_use_row_windows_across_gaps_and_skip_nulls(self, spark):
        polls = [
            make_sensor_row(n, at(days=n**3), aqi=aqi)
            for n, aqi in enumerate([None, 1, 2, 4, None, 8])
        ]
        silver_df = sensors.add_sensor_features(
            sensors.clean_polls(make_sensor_df(spark, polls))
        )
        actual = silver_df.orderBy("created_at").toArrow().to_pydict()
        assert actual["aqi_roll3h"] == [None, 1, 1.5, 2.333, 3, 6]
        assert actual["aqi_roll6h"] == [None, 1, 1.5, 2.333, 2.333, 3.75]
        assert actual["aqi_lag3h"] == [None, None, None, None, 1, 2]
        assert actual["aqi_delta1h"] == [None, None, 1, 2, None, None]

    def test_frozen_flag_requires_six_consecutive_equal_values_per_sensor(self, spark):
        series = {
            "stuck": [0.1] * 7 + [0.2],
            "gap": [3.0] * 5 + [None] + [3.0] * 5,
            "silent": [None] * 7,
            "short": [3.0] * 5,
        }
        values = [(name, aqi) for name, readings in series.items() for aqi in readings]
        polls = [
            make_sensor_row(n, at(hours=9 * n), name, aqi=aqi)
            for n, (name, aqi) in enumerate(values)
        ]
        silver_df = sensors.add_sensor_features(
            sensors.clean_polls(make_sensor_df(spark, polls))
        )
        assert column(
            silver_df.filter("sensor_frozen = 1"), "reading_id", "reading_id"
        ) == [5, 6]


@pytest.fixture(scope="module")
def dirty_sheets(spark):
    out_of_range_values = {"a_pm25": 600, "a_so2": 800, "a_rain": 200, "a_temp": -9999}
    return make_sheet_df(
        spark,
        [
            make_sheet_row(1, "Data/Hora"),
            make_sheet_row(
                2, at(hours=0), a_pm25_status="ok", b_pm25=4, b_pm25_status="Calib"
            ),
            make_sheet_row(
                3, at(hours=0), a_pm25="----", a_no2=9, a_no2_status="InVld"
            ),
            make_sheet_row(
                4,
                at(hours=0),
                a_so2=800,
                a_rain=200,
                b_pm25=5,
                b_pm25_status="INVÁLIDO",
            ),
            make_sheet_row(5, at(hours=1), **out_of_range_values),
        ],
    )


class TestStations:
    def test_silver_clips_values_and_ignores_other_statuses(self, dirty_sheets):
        clean_df = stations.clean_main_station(dirty_sheets).orderBy("sheet_row_id")
        assert clean_df.select(
            "sheet_row_id", "pm25", "no2", "so2", "rain", "temp"
        ).collect() == [
            (3, None, 9, None, None, None),
            (5, 500, None, 800, 150, 5),
        ]

    def test_light_load_drops_implausible_rows_and_uses_separate_limits(
        self, dirty_sheets
    ):
        loaded_df = stations.load_main_station(dirty_sheets)
        assert loaded_df.select("sheet_row_id", "so2", "rain").collect() == [
            (4, 500, 200)
        ]

    def test_unpivot_respects_status_of_each_measurement(self, dirty_sheets):
        unpivoted_df = stations.unpivot_stations(dirty_sheets).orderBy(
            "station", "sheet_row_id"
        )
        assert unpivoted_df.select(
            "station", "sheet_row_id", "pm25", "no2"
        ).collect() == [
            ("a", 3, None, None),
            ("a", 4, 10, None),
            ("a", 5, 500, None),
            ("b", 2, 4, None),
            *[("b", row_id, None, None) for row_id in (3, 4, 5)],
        ]

    def test_audit_counts_rows_and_clipped_values(self, dirty_sheets):
        steps_df = accounting.audit_sheet_cleaning(dirty_sheets)
        assert column(steps_df, "rows_after", "step_no") == [4, 3, 7, 7, 4]
        clipped_df = accounting.count_clipped_values(dirty_sheets).orderBy("measure")
        assert clipped_df.select(
            "measure", "n_values", "n_below", "n_above"
        ).collect() == [
            ("pm25", 2, 0, 1),
            ("rain", 2, 0, 2),
            ("temp", 1, 1, 0),
        ]

    def test_station_pair_duplicates_affect_frozen_flag_but_not_rolling_means(
        self, spark
    ):
        duplicates = [
            make_sheet_row(n, START, a_pm25=1 if n == 0 else 7, a_temp=20)
            for n in range(6)
        ]
        sheets_df = make_sheet_df(
            spark, [*duplicates, make_sheet_row(6, at(days=90), a_pm25=7, a_temp=22.5)]
        )
        pair_df = (
            stations.clean_station_pair(sheets_df)
            .filter("station = 'a'")
            .orderBy("measured_at")
        )
        actual_df = pair_df.select(
            "sheet_row_id", "sensor_frozen", "pm25_roll6h", "temp_delta1h"
        )
        assert actual_df.collect() == [(0, 0, 1, None), (6, 1, 4, 2.5)]

    def test_rain_sum_uses_6_rows_and_pm25_mean_uses_24_rows(self, spark):
        rows = [
            make_sheet_row(n, at(days=3 * n), a_pm25=n, a_rain=1 if n else "")
            for n in range(30)
        ]
        hourly_df = stations.clean_main_station(make_sheet_df(spark, rows))
        actual = (
            stations.add_station_features(hourly_df)
            .orderBy("measured_at")
            .toArrow()
            .to_pydict()
        )
        assert actual["rain_acc6h"][:8] == [None, 1, 2, 3, 4, 5, 6, 6]
        assert actual["pm25_roll24h"][-1] == sum(range(6, 30)) / 24
