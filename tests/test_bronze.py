"""Tests for Bronze ingestion and building Silver from the latest files. All files are synthetic."""

from __future__ import annotations

import hashlib
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from airshed.feeds import SENSOR, STATION
from airshed.plans import silver
from airshed.plans.bronze import BronzeFiles
from airshed.sources.tables import LANDED_FILES
from airshed.sources.text_files import plan_file_splits
from airshed.storage.lake import Lake, new_run_id
from airshed.storage.raw_files import fetch_splits
from tests.helpers import START, at, column, make_file_row, collect_records, write_rows

HEADER = "created_at,sensor_location,aqi,pm25"


def ingest(lake: Lake, *file_rows: dict) -> dict:
    table_path = Path(lake.root.path).with_name(f"{new_run_id()}.parquet")
    return BronzeFiles(lake).ingest(write_rows(table_path, LANDED_FILES, file_rows))


def read_stored_files(lake: Lake) -> dict[str, bytes]:
    root = Path(BronzeFiles(lake).root.path)
    files = [path for path in root.rglob("*") if path.is_file()]
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def read_split_texts(files_df: DataFrame) -> list[str]:
    return column(fetch_splits(plan_file_splits(files_df)), "file_text", "file_id")


def test_ingest_preserves_content_and_mtime_and_records_metadata(spark, lake):
    text = "\ufeffsão;1\r\n" * 200
    report = ingest(
        lake, make_file_row(1, text, file_name="a b.csv.gz", modified_at=at(days=-40))
    )

    path = "feed=sensor/partition_date=2024-01-01/site=town/a b.csv.gz"
    assert read_stored_files(lake) == {path: text.encode()}
    mtime = Path(BronzeFiles(lake).root.path, path).stat().st_mtime
    assert mtime == at(days=-40).replace(tzinfo=UTC).timestamp()
    (entry,) = collect_records(BronzeFiles(lake).manifest())
    assert entry["md5"] == hashlib.md5(text.encode()).hexdigest()
    assert (entry["bronze_path"], entry["size_bytes"], entry["size_kb"]) == (
        path,
        2200,
        2.1,
    )
    listing_df = spark.read.json(report["landed"]["deliveries"]["listing"])
    assert column(listing_df, "bronze_path") == [path]


def test_path_conflict_keeps_highest_file_id_within_and_across_runs(lake):
    first, second, third = (
        make_file_row(n, f"version {n}", file_name="same.csv") for n in (1, 2, 3)
    )
    next_day = make_file_row(0, "", file_name="same.csv", landed_at=at(days=1))
    ingest(lake, third, first, next_day)
    stored_files = read_stored_files(lake)
    assert sorted(stored_files.values()) == [b"", b"version 3"]

    ingest(lake, second, next_day)
    assert read_stored_files(lake) == stored_files
    assert column(BronzeFiles(lake).manifest(), "file_id", "file_id") == [0, 3]


def test_files_from_different_sites_do_not_overwrite_each_other(lake):
    sites = ["town", "Town", "a/b", "a+b %41"]
    ingest(
        lake,
        *[
            make_file_row(n, site, site=site, file_name="same.csv")
            for n, site in enumerate(sites)
        ],
    )
    assert (
        read_split_texts(BronzeFiles(lake).located(BronzeFiles(lake).manifest()))
        == sites
    )


def test_unsafe_file_names_cannot_escape_bronze_root(lake):
    names = [
        "../../escape",
        "/etc/x",
        "",
        ".",
        "_SUCCESS",
        "a:b",
        "x" * 300,
        "nul\0",
        "*[{",
    ]
    ingest(
        lake,
        *[
            make_file_row(n, str(n), "..", file_name=name)
            for n, name in enumerate(names)
        ],
    )
    bronze = BronzeFiles(lake)
    assert len(read_stored_files(lake)) == len(names)
    assert read_split_texts(bronze.located(bronze.manifest())) == list("012345678")


def test_ingests_loose_files_of_any_encoding_and_skips_missing_files(lake, tmp_path):
    (tmp_path / "sheet.bin").write_bytes(bytes(range(256)))
    paths = {STATION: str(tmp_path / "sheet.bin"), SENSOR: str(tmp_path / "absent.csv")}
    assert BronzeFiles(lake).ingest(loose_files=paths)["skipped"] == [paths[SENSOR]]
    assert list(read_stored_files(lake).values()) == [bytes(range(256))]


@pytest.fixture(scope="module")
def stocked_lake(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("bronze") / "lake"))
    sensor_csv = f"{HEADER}\n{START},s,1,1\n{START},s,2,2\n\nno time,s,3,3"
    station_csv = f"\n\nData/Hora;PM25;Status PM25\n{START};5;Calib\n{START};6;Ok"
    ingest(
        lake,
        make_file_row(1, sensor_csv, modified_at=at(hours=2)),
        make_file_row(2, HEADER, modified_at=at(hours=1)),
        make_file_row(3, HEADER, modified_at=at(hours=3), file_name="upload.tmp"),
        make_file_row(4, HEADER, site="tie"),
        make_file_row(5, sensor_csv, site="tie"),
        make_file_row(6, "aqi,pm25", site="refused"),
        make_file_row(7, HEADER, site="quiet"),
        make_file_row(8, station_csv, STATION),
        make_file_row(9, "", STATION, site="refused"),
    )
    return lake


def test_silver_uses_only_latest_complete_file_per_site(stocked_lake):
    file_stats_df = silver.build_silver_from_files(
        stocked_lake, silver.get_latest_files(stocked_lake), "csv"
    )
    assert file_stats_df.orderBy("file_id").collect() == [
        (SENSOR, "town", 1, True, 3, 1, 33.3),
        (SENSOR, "tie", 5, True, 3, 1, 33.3),
        (SENSOR, "refused", 6, False, None, None, None),
        (SENSOR, "quiet", 7, True, 0, 0, None),
        (STATION, "town", 8, True, 2, 1, 50),
        (STATION, "refused", 9, False, None, None, None),
    ]
    assert column(silver.load_silver(stocked_lake, SENSOR).rows, "aqi_roll3h") == [1, 1]
    assert column(silver.load_silver(stocked_lake, STATION).rows, "pm25") == [6]


def test_explicit_path_overrides_latest_file(stocked_lake, tmp_path):
    (tmp_path / "mine.csv").write_text("my own text")
    files_df = silver.get_latest_files(
        stocked_lake, {SENSOR: str(tmp_path / "mine.csv")}, site="town"
    )
    assert read_split_texts(files_df.filter("site = 'town' AND feed = 'sensor'")) == [
        "my own text"
    ]
    assert files_df.count() == 6
