"""Tests for table storage, JSON documents and incremental writes. Unusual names and strings are synthetic."""

from __future__ import annotations

import gzip
import itertools
import json
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from airshed.session import CHECKPOINT_DIR_KEY, get_shared_folder, run_concurrently
from airshed.storage import documents, increments, tables
from airshed.storage.increments import CommitLog, Partitioning, UpsertTable
from airshed.storage.lake import HadoopPath, whole_job
from tests.helpers import assert_same_table, at, column, make_df

SCHEMA = "id bigint, time timestamp_ntz, text string"


class TestTables:
    @pytest.mark.parametrize("fmt", tables.FORMATS)
    def test_round_trip(self, spark, lake, fmt):
        special_chars = 'é ,"\\\n\r\t#\0\ufeff'
        texts = [
            "".join(text)
            for n in (1, 2, 3)
            for text in itertools.product(special_chars, repeat=n)
        ]
        texts += [None, "null", "x" * 100_000]
        timestamp = datetime(2024, 3, 10, 2, 30, microsecond=1)
        df = make_df(
            spark, SCHEMA, [(n, timestamp, text) for n, text in enumerate(texts)]
        )
        tables.write_table(df, lake.silver / "t", fmt)
        assert_same_table(tables.load_table(lake.silver / "t", fmt).rows, df)

    def test_load_falls_back_to_csv_and_reads_empty_strings_as_null(self, spark, lake):
        tables.write_table(
            make_df(spark, SCHEMA, [(1, None, "")]), lake.silver / "t", "csv"
        )
        stored = tables.load_table(lake.silver / "t", "parquet")
        assert (stored.format, stored.rows.collect()) == ("csv", [(1, None, None)])

    def test_csv_is_gzipped_with_header(self, spark, lake, tmp_path):
        df = spark.range(0, 5000, 1, 1).selectExpr(
            "id", "'Praça da Estação Central' AS place"
        )
        tables.write_table(df, lake.silver / "t", "csv")
        (file,) = tmp_path.rglob("part-*.csv.gz")
        text = gzip.decompress(file.read_bytes()).decode()
        assert text.splitlines()[:2] == [
            '"id","place"',
            '"0","Praça da Estação Central"',
        ]
        assert file.stat().st_size < len(text) / 5

    def test_overwrite_replaces_all_partitions(self, spark, lake):
        for row_id in (1, 2):
            df = make_df(spark, SCHEMA, [(row_id, None, None)])
            stored = tables.write_table(df, lake.silver / "t", partition_by=["id"])
        assert column(stored.rows, "id") == [2]

    def test_overwrite_replaces_table_regardless_of_previous_format(self, spark, lake):
        for n_rows, fmt in enumerate(["parquet", "csv", "parquet"]):
            tables.write_table(spark.range(n_rows), lake.silver / "t", fmt)
            for requested_fmt in tables.FORMATS:
                stored = tables.load_table(lake.silver / "t", requested_fmt)
                assert (stored.format, stored.n_rows, stored.rows.count()) == (
                    fmt,
                    n_rows,
                    n_rows,
                )

    def test_workspace_cleans_up_only_its_own_tables(self, spark):
        unrelated_df = tables.materialise(spark.range(2), "label")
        with pytest.raises(OSError), tables.Workspace(spark, "label") as workspace:
            workspace_table = workspace.store(spark.range(3))
            assert workspace_table.rows.count() == 3
            raise OSError
        assert not workspace_table.location.exists() and unrelated_df.count() == 2

    def test_whole_job_cleans_up_tables_materialised_in_worker_threads(self, spark):
        scratch_dir = HadoopPath.scratch(spark, "any").parent
        names_before = scratch_dir.names()
        with whole_job(spark):
            results = run_concurrently(
                spark, {"one": lambda: tables.materialise(spark.range(2), "label")}
            )
            assert results["one"].count() == 2
        assert scratch_dir.names() == names_before

    def test_incomplete_table_is_treated_as_missing(self, spark, lake):
        spark.range(1).write.parquet((lake.silver / "t.parquet").path)
        with pytest.raises(
            tables.MissingTableError, match="neither as Parquet nor as CSV"
        ):
            tables.load_table(lake.silver / "t")


class TestDocuments:
    MEMBERS = "section string, subject string, json string"

    @pytest.mark.parametrize("sections", [[], ["b"], ["b", "a"]])
    def test_part_files_merge_into_one_document(self, spark, lake, sections):
        subjects = {
            name: [n] for n, name in enumerate(["", "[são]", 'a"\\', "two\nlines", "🌫"])
        }
        members = [
            (s, name, json.dumps(value))
            for s in sections
            for name, value in subjects.items()
        ]
        parts_dir = lake.gold / "parts"
        target = lake.gold / "whole.json"
        documents.write_parts(
            make_df(spark, self.MEMBERS, members), {"unit": "µg"}, parts_dir
        )
        assert documents.join_parts(parts_dir, [target]) == [target.path]
        assert target.read_json() == {"unit": "µg", **dict.fromkeys(sections, subjects)}
        assert "µg" in Path(target.path).read_text("utf-8")

    def test_merging_many_part_files_preserves_all_members(self, spark, lake):
        no_aqe_session = spark.newSession()
        no_aqe_session.conf.set("spark.sql.adaptive.enabled", False)
        parts_dir = HadoopPath(no_aqe_session, lake.gold.path) / "parts"
        target = lake.gold / "whole.json"
        members_df = make_df(
            no_aqe_session,
            self.MEMBERS,
            [("ab"[n % 2], str(n), str(n)) for n in range(500)],
        )
        documents.write_parts(members_df, {"n": 1}, parts_dir)
        documents.join_parts(parts_dir, [target])
        even, odd = ({str(n): n for n in range(start, 500, 2)} for start in (0, 1))
        assert len(parts_dir.names("part-*")) == 8
        assert target.read_json() == {"n": 1, "a": even, "b": odd}


class TestIncrements:
    @pytest.fixture
    def journal(self, lake):
        return CommitLog(lake.live)

    @pytest.fixture
    def table(self, spark, lake, journal):
        table = UpsertTable(
            lake.live / "t", SCHEMA, Partitioning.by_week("time"), journal
        )
        df = make_df(
            spark, SCHEMA, [(1, at(), "old"), (2, at(), "old"), (3, at(days=7), "old")]
        )
        journal.commit("first", [table.stage_upsert(df, ["id"])])
        return table

    def test_staged_rows_are_visible_only_after_commit(self, spark, table, journal):
        snapshot_df = table.read()
        staged = table.stage_upsert(make_df(spark, SCHEMA, [(2, at(), "new")]), ["id"])
        assert column(table.read(), "text", "id") == ["old", "old", "old"]
        assert not journal.is_applied("second")

        journal.commit("second", [staged])
        assert column(table.read(), "text", "id") == ["old", "new", "old"]
        assert column(snapshot_df, "text", "id") == ["old", "old", "old"]
        assert journal.is_applied("first") and journal.last_increment() == "second"

    def test_emptied_partition_does_not_expose_uncommitted_rows(
        self, spark, table, journal
    ):
        table.stage(make_df(spark, SCHEMA, [(9, at(), "abandoned")]), ["2024-01-01"])
        journal.commit(
            "second", [table.stage(make_df(spark, SCHEMA, []), ["2024-01-01"])]
        )
        assert column(table.read(), "id") == [3]

    def test_rejects_rows_outside_staged_partitions(self, spark, table):
        with pytest.raises(PySparkException, match="outside the partitions"):
            table.stage(make_df(spark, SCHEMA, [(9, at(), "stray")]), ["2024-01-08"])
        assert table.read().count() == 3

    def test_read_prunes_unrequested_partitions(self, table):
        (file,) = table.read({"2024-01-08", "2030-01-07"}).inputFiles()
        assert "week_start=2024-01-08" in file

    def test_commit_log_preserves_order_across_many_commits(self, journal):
        for number in range(12, 0, -1):
            journal.commit(f"part-{number}", [])
        assert (journal.last_increment(), journal.last_increment("other")) == (
            "part-1",
            None,
        )
        assert not journal.is_applied("1")

    def test_increment_name_is_not_treated_as_glob(self, journal):
        journal.commit("first", [])
        assert not journal.is_applied("f*")

    def test_truncated_log_entry_falls_back_to_previous_commit(self, lake, journal):
        journal.commit("first", [])
        # Write truncated JSON to simulate a crash mid-write.
        Path(lake.live.path, "journal", "0.json").write_text('{"number": 2, "incre')
        assert journal.last_increment() == "first"

    def test_replayed_append_overwrites_uncommitted_attempt(
        self, spark, table, journal
    ):
        for row_id in (8, 9):
            staged = table.stage_append(
                make_df(spark, SCHEMA, [(row_id, at(), None)]), ["2024-01-01"]
            )
        journal.commit("second", [staged])
        assert column(table.read(), "id", "id") == [1, 2, 3, 9]

    def test_directory_count_and_commit_log_stay_bounded_across_appends(
        self, spark, lake, table, journal
    ):
        with mock.patch.object(increments, "_PIECES", 2):
            for row_id in range(4, 10):
                df = make_df(spark, SCHEMA, [(row_id, at(), None)])
                journal.commit(str(row_id), [table.stage_append(df, ["2024-01-01"])])
        assert column(table.read(), "id", "id") == list(range(1, 10))
        assert len(table.location.glob("week_start=2024-01-01/*")) == 4
        assert len((lake.live / "journal").names()) == 2


class TestSession:
    def test_scratch_path_is_under_configured_checkpoint_dir(self, spark, tmp_path):
        session = spark.newSession()
        with mock.patch.object(
            session.conf, "get", {CHECKPOINT_DIR_KEY: str(tmp_path)}.get
        ):
            assert HadoopPath.scratch(session, "label").path.startswith(str(tmp_path))

    def test_shared_folder_requires_checkpoint_dir_on_cluster(self):
        cluster_session = mock.Mock()
        cluster_session.conf.get.return_value = (
            cluster_session.sparkContext.getCheckpointDir.return_value
        ) = None
        cluster_session.sparkContext.master = "yarn"
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
            get_shared_folder(cluster_session)

    def test_run_concurrently_propagates_job_failure(self, spark):
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0}
            )
