"""Test batch job outputs and exit codes, using the CLI where available."""

from __future__ import annotations

import hashlib
import json
from pathlib import Path
from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from airshed import cli
from airshed.feeds import SENSOR, STATION
from airshed.model.boosting import BoostingConfig
from airshed.plans import gold, quality, silver
from airshed.plans.bronze import BronzeSnapshot, land_rows
from airshed.queries.inputs import feed_paths, read_raw_feeds
from airshed.sources.tables import (
    ALL_TABLES,
    FEED_TABLES,
    QUALITY_RULES,
    RIDE_SCENARIOS,
)
from airshed.storage.lake import Lake, HadoopPath
from tests.helpers import (
    assert_same_table,
    at,
    column,
    make_sensor_row,
    make_sensor_df,
    collect_records,
    make_sheet_df,
    make_sheet_row,
    write_data_dir,
)


@pytest.fixture
def airshed(spark, capsys):
    """Provide a CLI runner that uses the test session and returns the exit code and report."""

    def run(*arguments: object) -> tuple[int, dict | None]:
        status = cli.main([str(argument) for argument in arguments])
        return status, json.loads(capsys.readouterr().out or "null")

    return run


@pytest.fixture(scope="module")
def data_dir(small_data, tmp_path_factory) -> str:
    """Write the small sample with quarterly landing times to keep the Bronze file count low."""
    tables = {table.name: pq.read_table(table.path(small_data)) for table in ALL_TABLES}
    for feed in FEED_TABLES.values():
        table = tables[feed.name]
        quarters = pc.ceil_temporal(table["landed_at"], unit="quarter")
        tables[feed.name] = table.drop_columns("landed_at").append_column(
            "landed_at", quarters
        )
    out_dir = tmp_path_factory.mktemp("quarterly")
    return write_data_dir(
        out_dir, **{name: table.to_pylist() for name, table in tables.items()}
    )


@pytest.fixture(scope="module")
def inputs(data_dir) -> list[str]:
    return [
        arg
        for feed, path in feed_paths(data_dir).items()
        for arg in (f"--{feed}", path)
    ]


@pytest.fixture(scope="module")
def full_lake(spark, inputs, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("full")))
    cli.main(["run", "--lake", lake.root.path, *inputs, "--trees", "3"])
    return lake


def get_stage_statuses(report: dict) -> list[str]:
    return [stage["status"] for stage in report["stages"]]


def get_stage_counts(report: dict) -> list[tuple]:
    return [
        (stage.get("n_sensor"), stage.get("n_station")) for stage in report["stages"]
    ]


class TestMedallionRun:
    def test_writes_all_layers_and_reports_counts(self, spark, full_lake, data_dir):
        report = (full_lake.runs / "last_run.json").read_json()
        raw_dfs = read_raw_feeds(spark, data_dir)
        raw_counts = tuple(df.count() for df in raw_dfs.values())
        clean_counts = tuple(
            silver.transform_to_silver(feed, df).count() for feed, df in raw_dfs.items()
        )
        gate_report = (full_lake.quality / "gate_report.json").read_json()

        assert get_stage_counts(report)[:3] == [raw_counts, clean_counts, clean_counts]
        assert sum(get_stage_counts(report)[3]) == gate_report["totals"]["ok"]
        assert report["passed"] == gate_report["passed"]
        assert (full_lake.runs / f"{report['run_id']}.json").read_json() == report
        assert (full_lake.bronze / "rows/feed=station/partition_date=*").exists()
        assert (full_lake.silver / "sensor_report.json").read_json()[
            "n_clean"
        ] == clean_counts[0]

    def test_source_overwrites_only_its_own_rows(self, spark, lake):
        for row_id, source in enumerate("aba"):
            land_rows(
                lake, SENSOR, make_sensor_df(spark, [make_sensor_row(row_id)]), source
            )
        assert column(
            BronzeSnapshot(lake).rows[SENSOR], "reading_id", "reading_id"
        ) == [1, 2]

    def test_keep_going_runs_all_stages_and_exits_nonzero(self, airshed, lake):
        status, report = airshed("run", "--lake", lake.root.path, "--keep-going")
        assert (status, get_stage_statuses(report)[2:]) == (1, ["failed", "failed"])


class TestGold:
    def test_dashboard_json_contains_rounded_gold_metrics(self, full_lake):
        document = (full_lake.dashboard / "gold.json").read_json()
        metrics = {
            tuple(row[:3]): row["value"]
            for row in gold.load_gold_metrics(full_lake).collect()
        }
        site = min(document["station_summary"])
        heatmap = document["hour_month_heatmap"][site]

        assert document == (full_lake.gold / "aggregates.json").read_json()
        assert {section for section, _, _ in metrics} == set(document) - {
            "labels",
            "model",
        }
        mean = document["station_summary"][site]["pm25_mean"]
        assert mean == metrics["station_summary", site, "pm25_mean"]
        grid = [(hour, month) for hour in range(24) for month in range(1, 13)]
        assert [(cell["hour"], cell["month"]) for cell in heatmap] == grid
        for cell in heatmap:
            exact_mean = metrics[
                "hour_month_heatmap", site, f"{cell['hour']}/{cell['month']}"
            ]
            assert cell["pm25_mean"] == round(cell["pm25_mean"], 2)
            assert cell["pm25_mean"] == pytest.approx(exact_mean, abs=0.005 + 1e-9)

    def test_report_includes_model_samples_and_importances(self, full_lake):
        model_report = (full_lake.gold / "report.json").read_json()["model"]
        assert (
            len(model_report["sample_real"])
            == len(model_report["sample_predicted"])
            == 120
        )
        assert sum(model_report["feature_importance"].values()) == pytest.approx(1)

    def test_gold_and_quality_gate_read_latest_silver_after_format_change(
        self, spark, lake
    ):
        for n_hours, fmt in [(1, "parquet"), (3, "csv")]:
            station_df = make_sheet_df(
                spark, [make_sheet_row(n, at(hours=n)) for n in range(n_hours)]
            )
            silver.build_silver(lake, {STATION: station_df}, fmt)
        assert gold.build_gold(lake)["silver_rows"] == {STATION: 3}
        assert (lake.dashboard / "gold.json").read_json()["station_summary"]["town"][
            "total"
        ] == 3
        assert (
            quality.validate_silver(lake, feeds=[STATION]).report["results"][-1][
                "observed"
            ]
            == 3
        )

    def test_fails_without_station_silver(self, airshed, lake):
        assert airshed("gold", "--lake", lake.root.path) == (1, None)

    def test_omits_sensor_sections_without_sensor_silver(self, airshed, lake, inputs):
        assert (
            airshed("silver", "--lake", lake.root.path, *inputs[2:], "--fmt", "csv")[0]
            == 0
        )
        status, report = airshed("gold", "--lake", lake.root.path, "--skip-model")
        assert (status, list(report["silver_rows"])) == (0, [STATION])
        assert "sensor_stats" not in (lake.dashboard / "gold.json").read_json()


class TestQuality:
    @pytest.mark.parametrize(("hours", "critical"), [(1000, 0), (999, 1)])
    def test_gate_fails_only_on_critical_violations(self, spark, lake, hours, critical):
        constant_df = make_sheet_df(
            spark, [make_sheet_row(n, at(hours=n)) for n in range(hours)]
        )
        silver.build_silver(lake, {STATION: constant_df})
        result = quality.validate_silver(lake, feeds=[STATION])
        assert result.report["totals"]["warning"] == 5
        assert result.report["totals"]["critical"] == critical
        assert result.passed == (critical == 0)

    def test_gate_writes_report_before_failing(self, airshed, lake):
        status, report = airshed("quality", "--lake", lake.root.path)
        assert (status, len(report["results"])) == (1, 16)
        assert (lake.quality / "gate_report.json").read_json() == report

    def test_rules_command_reports_on_all_rules(self, airshed, lake, inputs, data_dir):
        rules_path = QUALITY_RULES.path(data_dir)
        status, report = airshed(
            "rules", "--lake", lake.root.path, *inputs, "--rules", rules_path
        )
        assert (
            report["totals"]["total"]
            == QUALITY_RULES.read(lake.spark, data_dir).count()
        )
        assert status == (1 if report["totals"]["critical"] else 0)

    def test_rule_results_are_independent_of_batch_size(self, spark, lake, data_dir):
        raw_dfs = read_raw_feeds(spark, data_dir)
        rules_df = QUALITY_RULES.read(spark, data_dir)
        expected = quality.validate_incoming(lake, raw_dfs, rules_df).results.toArrow()
        with mock.patch.object(quality, "RULES_PER_BATCH", 15):
            assert_same_table(
                quality.validate_incoming(lake, raw_dfs, rules_df).results, expected
            )


class TestStandAloneCleaner:
    def test_report_covers_both_feeds(self, airshed, spark, inputs, tmp_path):
        status, report = airshed("clean", "--out", tmp_path, *inputs)
        assert (
            status,
            len(report[SENSOR]["steps"]),
            len(report[STATION]["steps"]),
        ) == (0, 10, 5)
        assert report["cross_check"]["peak_concordant"] is not None
        saved = json.loads((tmp_path / "cleaning_report.json").read_text())
        clip_stats = saved.pop("station_clip_report")
        null_stats = saved.pop("station_null_profile")
        assert saved == report
        assert all(
            len(clip["limits"]) == 2 for site in clip_stats.values() for clip in site
        )
        assert all(len(site) == 6 for site in null_stats.values())
        for feed in (SENSOR, STATION):
            assert (
                spark.read.parquet(report[feed]["output"]).count()
                == report[feed]["n_clean"]
            )

    def test_cleans_available_source_when_other_is_missing(
        self, airshed, inputs, tmp_path
    ):
        missing_station_args = ("--station", tmp_path / "absent")
        status, report = airshed(
            "clean", "--out", tmp_path, *inputs[:2], *missing_station_args
        )
        assert (status, set(report)) == (0, {"run_at", SENSOR})

    def test_fails_and_logs_missing_column_names(self, airshed, tmp_path, caplog):
        (tmp_path / "polls.csv").write_text("created_at,sensor_location\n")
        assert airshed(
            "clean", "--out", tmp_path, "--sensor", tmp_path / "polls.csv"
        ) == (1, None)
        assert "aqi, pm25" in caplog.text


class TestDashboardExport:
    def test_export_includes_sections_sample_and_model(self, airshed, lake, inputs):
        scratch_dir = HadoopPath.scratch(lake.spark, "any").parent
        entries_before = scratch_dir.names()
        assert (
            airshed("export", "--lake", lake.root.path, *inputs, "--trees", 2)[0] == 0
        )
        assert scratch_dir.names() == entries_before
        text = Path((lake.dashboard / "export.json").path).read_text("utf-8")
        document = json.loads(text)
        assert "Transição" in text
        assert len(document["scatter_sample"]) == 800
        assert document["model"]["n_test"] > 0
        for daily_series in document["sensor_daily_series"].values():
            dates = [record["reading_date"] for record in daily_series]
            assert dates == sorted(set(dates))


def test_ingests_single_file_through_bronze_to_silver(airshed, lake, tmp_path):
    (tmp_path / "polls.csv").write_text(
        f"created_at,sensor_location,aqi,pm25\n{at()},s,1,2\n"
    )
    _, report = airshed(
        "bronze", "--lake", lake.root.path, "--sensor", tmp_path / "polls.csv"
    )
    assert report["landed"][SENSOR]["files"] == 1
    assert airshed("silver-latest", "--lake", lake.root.path) == (
        0,
        {"files": 1, "accepted": 1},
    )
    assert silver.load_silver(lake, SENSOR).rows.count() == 1


def test_scores_requests_with_saved_model(airshed, full_lake, data_dir, tmp_path):
    request_args = (
        "--requests",
        RIDE_SCENARIOS.path(data_dir),
        "--out",
        tmp_path / "scored",
    )
    assert airshed("score", "--lake", tmp_path / "no-model", *request_args) == (1, None)
    status, report = airshed("score", "--lake", full_lake.root.path, *request_args)
    scored_requests = collect_records(full_lake.spark.read.parquet(report["output"]))
    assert status == 0 and any(request["band"] for request in scored_requests)


def test_named_query_writes_output_and_refuses_to_overwrite(
    airshed, spark, data_dir, tmp_path
):
    command = ("query", "rain_effect", "--data", data_dir, "--out", tmp_path / "rain")
    assert airshed(*command)[0] == 0
    assert airshed(*command) == (1, None)
    assert spark.read.parquet(str(tmp_path / "rain")).count() > 0
