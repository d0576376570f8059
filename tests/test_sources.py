"""Test the readers for landed files and path-based inputs. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import logging
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.cleaning.sensors import clean_polls
from airshed.cleaning.stations import clean_main_station, clean_station_pair
from airshed.feeds import SENSOR, STATION, STATION_MEASURES
from airshed.operators.frames import MissingColumnsError
from airshed.queries import cleaning
from airshed.sources import sensor_files, sheet_files, text_files
from airshed.sources.inputs import read_feed, read_feeds
from airshed.sources.tables import LANDED_FILES, SENSOR_READINGS, SHEET_CELLS
from tests.helpers import (
    START,
    at,
    column,
    make_file_row,
    make_file_df,
    collect_records,
    write_data_dir,
)

HEADER = "created_at,sensor_location,aqi,pm25"


class TestSensorFiles:
    def test_missing_columns_are_listed_in_deterministic_order(self, spark):
        texts = [
            '\ufeff"pm25",aqi,humidity,sensor_location,created_at\r\n',
            "AQI, pm25,created_at",
        ]
        files = make_file_df(
            spark, [make_file_row(n, text) for n, text in enumerate(texts)]
        )
        valid, invalid = collect_records(sensor_files.check_headers(files), "file_id")
        assert valid["accepted"] and valid["missing_required"] == []
        assert valid["missing_optional"] == [
            "aqi_category",
            "temperature",
            "wind_speed",
        ]
        assert not invalid["accepted"] and invalid["missing_required"] == [
            "aqi",
            "pm25",
            "sensor_location",
        ]

    def test_preserves_line_numbers_and_tolerates_unclosed_quotes(self, spark):
        text = f'{HEADER}\n\nt,s,1,2\r\n"never closed,s\nt'
        rows = collect_records(
            sensor_files.read_polls(make_file_df(spark, [make_file_row(1, text)])),
            "line_no",
        )
        assert [(row["line_no"], row["pm25"]) for row in rows] == [
            (3, 2),
            (4, None),
            (5, None),
        ]

    @settings(max_examples=5, deadline=None, database=None)
    @given(st.lists(st.text('aé ,";\\', min_size=1), min_size=40))
    def test_sensor_names_round_trip_through_csv(self, spark, names):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(
            [HEADER.split(","), *[["t", name, 1, 2] for name in names]]
        )
        polls = sensor_files.read_polls(
            make_file_df(spark, [make_file_row(1, buffer.getvalue())])
        )
        actual = [
            (row["sensor_location"], row["pm25"])
            for row in collect_records(polls, "line_no")
        ]
        assert actual == [(name, 2) for name in names]

    def test_long_quoted_field_is_not_truncated(self, spark):
        name = 'a,"' * 100_000
        text = f'{HEADER}\nt,"' + name.replace('"', '""') + '",1,2'
        polls = sensor_files.read_polls(make_file_df(spark, [make_file_row(1, text)]))
        assert column(polls, "sensor_location") == [name]


class TestSheetFiles:
    def test_duplicate_headers_are_suffixed_and_paired_with_adjacent_status(
        self, spark
    ):
        text = f"Report\n\nRH;Data/Hora;RH;status RH;RH\n1;{START};2;Inv;3\nMean;;9"
        cells = sheet_files.read_cells(
            make_file_df(spark, [make_file_row(1, text, STATION)])
        )
        assert cells.orderBy("title").select(
            "line_no", "title", "status", "value"
        ).collect() == [
            (4, "RH", None, 1),
            (4, "RH.1", "Inv", None),
            (4, "RH.2", None, 3),
        ]

    def test_full_sheet_maps_every_cell_to_its_column(self, spark):
        headers = ["Data/Hora"]
        for station, measures in STATION_MEASURES.items():
            prefixes = sheet_files.HEADER_PREFIXES | (
                {"rad": "Radiação"} if station == "b" else {}
            )
            for measure in measures:
                headers += [
                    f"{prefixes[measure]} (unit)",
                    f"Status {prefixes[measure]}",
                ]
        text = "\n".join(
            ["", "", ";".join(headers), ";".join(["sheet_time", *SHEET_CELLS])]
        )
        df = sheet_files.read_sheet_rows(
            make_file_df(spark, [make_file_row(1, text, STATION)])
        )
        (row,) = collect_records(df.select("sheet_time", *SHEET_CELLS))
        assert list(row) == list(row.values())

    def test_landed_sheet_parsing_matches_naive_split(self, spark, sample_data):
        expected = []
        for file in collect_records(LANDED_FILES.read(spark, sample_data), "file_id"):
            lines = file["file_text"].replace("\r\n", "\n").split("\n")
            headers = (
                lines[2].split(";")
                if file["feed"] == STATION and len(lines) > 2
                else []
            )
            for line_no, line in enumerate(
                lines[3:] if "Data/Hora" in headers else [], start=4
            ):
                first_values = dict(reversed(list(zip(headers, line.split(";")))))
                expected_values = [
                    first_values.get(header) or None
                    for header in ("Data/Hora", "PM25 (ug/m3)")
                ]
                expected += (
                    [(file["file_id"], line_no, *expected_values)] if line else []
                )
        df = cleaning.sheet_export_rows(spark, sample_data).orderBy(
            "file_id", "line_no"
        )
        assert expected
        assert (
            df.select("file_id", "line_no", "sheet_time", "a_pm25").collect()
            == expected
        )

    def test_both_cleaners_deduplicate_in_favor_of_earlier_file(self, spark, tmp_path):
        header = "Report\n\nData/Hora;PM25\n"
        later_file = make_file_row(
            2**63 - 1, f"{header}{START};9\n{at(hours=1)};8", STATION
        )
        earlier_file = make_file_row(-5, f"{header}\n\n{START};1\n{START};2", STATION)
        df = cleaning.sheet_export_rows(
            spark, write_data_dir(tmp_path, landed_files=[later_file, earlier_file])
        )
        assert column(clean_main_station(df), "pm25", "measured_at") == [1, 8]
        assert column(clean_station_pair(df), "pm25", "station", "measured_at") == [
            1,
            8,
            None,
            None,
        ]


class TestInputsByPath:
    def test_each_file_in_directory_is_parsed_with_its_own_header(
        self, spark, tmp_path
    ):
        (tmp_path / "a [1].csv").write_text(f"{HEADER}\n{START},s,1,2\n")
        (tmp_path / "b %41.csv").write_text(
            f"pm25,aqi,sensor_location,created_at\n4,3,t,{START}"
        )
        raw_df = read_feed(spark, SENSOR, str(tmp_path)).orderBy("reading_id")
        assert raw_df.select("sensor_location", "aqi", "pm25").collect() == [
            ("s", 1, 2),
            ("t", 3, 4),
        ]

    @pytest.mark.parametrize("piece_bytes", [7, 500])
    def test_large_sheet_is_parsed_in_parallel(self, spark, tmp_path, piece_bytes):
        lines = [
            "Estação",
            "",
            "Data/Hora;PM25",
            *[f"{at(hours=n)};{n}" for n in range(200)],
        ]
        (tmp_path / "sheet.csv").write_bytes("\r\n".join(lines).encode())
        with mock.patch.object(text_files, "PIECE_BYTES", piece_bytes):
            raw_df = read_feed(spark, STATION, str(tmp_path / "sheet.csv"))
        rows = collect_records(
            raw_df.withColumn("task", F.spark_partition_id()), "sheet_row_id"
        )
        assert [row["a_pm25"] for row in rows] == [str(n) for n in range(200)]
        assert len({row["task"] for row in rows}) >= min(
            2, spark.sparkContext.defaultParallelism
        )

    def test_csv_deduplication_keeps_earlier_line(self, spark, tmp_path):
        path = tmp_path / "polls.csv"
        path.write_text(
            f"pm25,aqi,sensor_location,created_at\n1,x,s,{START}\n3,4,s,{START}\n"
        )
        raw_df = read_feed(spark, SENSOR, str(path), site="town")
        assert raw_df.schema.simpleString() == SENSOR_READINGS.schema.simpleString()
        clean_df = clean_polls(raw_df).select("site", "pm25", "aqi", "temperature")
        assert clean_df.collect() == [("town", 1, None, None)]

    def test_values_are_valid_when_status_column_is_missing(self, spark, tmp_path):
        path = tmp_path / "sheet.csv"
        path.write_text(f"Report\n\nData/Hora;PM25 (ug/m3)\n{START};7\n{START};8\n")
        assert column(
            clean_main_station(read_feed(spark, STATION, str(path))), "pm25"
        ) == [7]

    def test_error_lists_missing_required_columns(self, spark, tmp_path):
        path = tmp_path / "polls.csv"
        path.write_text("created_at,aqi\n")
        with pytest.raises(MissingColumnsError, match="pm25, sensor_location"):
            read_feed(spark, SENSOR, str(path))

    def test_missing_source_is_skipped_with_warning(self, spark, tmp_path, caplog):
        with caplog.at_level(logging.WARNING):
            assert (
                read_feeds(spark, {SENSOR: str(tmp_path / "absent"), STATION: None})
                == {}
            )
        assert "skipping the sensor source" in caplog.text
