"""Bronze layer: raw files and rows, stored as is by feed and landing date, without validation."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.feeds import FEEDS
from airshed.operators.ranking import first_per_key
from airshed.session import run_concurrently
from airshed.sources import text_files
from airshed.sources.inputs import DEFAULT_SITE, existing_paths
from airshed.sources.sizing import tune_task_sizes
from airshed.sources.tables import FEED_TABLES, LANDED_FILES
from airshed.storage.increments import CommitLog, Partitioning, UpsertTable
from airshed.storage.lake import Lake, HadoopPath, new_run_id, timestamp
from airshed.storage.raw_files import sanitize_name, store_files, build_file_uri

MANIFEST_SCHEMA = (
    "file_id bigint, feed string, site string, partition_date date, file_name string, "
    "landed_at timestamp_ntz, modified_at timestamp_ntz, size_bytes bigint, size_kb double, "
    "md5 string, origin string, bronze_path string"
)

# Upsert key: deliveries that match on these columns are versions of the same file.
_FILE_KEY_COLUMNS = ["file_name", "partition_date", "site", "feed"]

_LISTING_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Writing up to this many files for each task and each date is cheaper than shuffling all raw rows.
_FILES_PER_TASK_OR_DATE = 4


class BronzeFiles:
    """The raw files delivered to a lake, and the manifest that tracks them."""

    def __init__(self, lake: Lake) -> None:
        self._spark = lake.spark
        self.root = lake.bronze / "files"
        self.reports = lake.bronze / "reports"
        self._journal = CommitLog(lake.bronze)
        self._manifest = UpsertTable(
            lake.bronze / "manifest",
            MANIFEST_SCHEMA,
            Partitioning.by_month("partition_date"),
            self._journal,
        )

    def manifest(self) -> DataFrame:
        """Return one row per stored file: origin, destination, timestamps, size and checksum."""
        return self._manifest.read()

    def finished(self) -> DataFrame:
        """Return the manifest entries downstream stages try to read: known feeds' ``.csv`` files."""
        is_feed_csv = F.col("feed").isin(*FEEDS) & F.col("file_name").endswith(".csv")
        return self.manifest().filter(is_feed_csv)

    def located(self, manifest_df: DataFrame) -> DataFrame:
        """Add the ``uri`` column that ``text_files`` uses to read each manifest entry's file."""
        return manifest_df.withColumn("uri", build_file_uri(self.root, "bronze_path"))

    def ingest(
        self,
        deliveries: str | None = None,
        loose_files: Mapping[str, str | None] | None = None,
        site: str = DEFAULT_SITE,
    ) -> dict:
        """Ingest a deliveries table and a site's standalone files by feed; return the run report.

        Missing sources are skipped with a warning. The report includes the path to a listing of the
        ingested files, which Spark writes alongside it as JSON Lines.
        """
        sources = {"deliveries": deliveries, **(loose_files or {})}
        available_sources = existing_paths(self._spark, sources)
        run_id = new_run_id()
        report = {
            "run_id": run_id,
            "run_at": timestamp(),
            "skipped": [
                path
                for name, path in sources.items()
                if path and name not in available_sources
            ],
            "landed": {},
        }
        for name, path in available_sources.items():
            if name == "deliveries":
                files_df = self._spark.read.schema(LANDED_FILES.schema).parquet(path)
            else:
                max_file_id = self.manifest().agg(F.max("file_id")).first()[0] or 0
                files_df = text_files.list_files(
                    self._spark, name, path, site, first_id=max_file_id + 1
                )
            report["landed"][name] = self.land(files_df, path, f"{run_id}-{name}")
        (self.reports / f"{run_id}.json").write_json(report)
        return report

    def land(self, deliveries: DataFrame, origin: str, batch_id: str) -> dict:
        """Store each delivery unless a higher ``file_id`` in this or an earlier run supersedes it.

        Each delivery has either inline ``file_text`` or the ``uri`` of a file of any size.
        """
        dated_df = deliveries.withColumn("partition_date", F.to_date("landed_at"))
        existing_df = self._manifest.read(
            self._manifest.partitioning.touched_by(dated_df)
        )
        latest_df = (
            first_per_key(dated_df, _FILE_KEY_COLUMNS, F.desc("file_id"))
            .join(
                existing_df.select(
                    *_FILE_KEY_COLUMNS, F.col("file_id").alias("stored_id")
                ),
                _FILE_KEY_COLUMNS,
                "left",
            )
            .filter(
                F.col("stored_id").isNull() | (F.col("stored_id") <= F.col("file_id"))
            )
            .drop("stored_id")
        )

        listing_dir = self.reports / batch_id
        written_df = store_files(_add_file_metadata(latest_df, origin), self.root)
        written_df = written_df.withColumn(
            "size_kb", F.bround(F.col("size_bytes") / 1024, 1)
        )
        written_df.write.mode("overwrite").options(**_LISTING_OPTIONS).json(
            listing_dir.path
        )
        landed_df = self._spark.read.options(**_LISTING_OPTIONS).json(
            listing_dir.path, MANIFEST_SCHEMA
        )
        self._journal.commit(
            batch_id, [self._manifest.stage_upsert(landed_df, _FILE_KEY_COLUMNS)]
        )

        n_files, n_bytes = landed_df.agg(F.count("*"), F.sum("size_bytes")).first()
        return {
            "origin": origin,
            "files": n_files,
            "bytes": n_bytes or 0,
            "listing": listing_dir.path,
        }


def _add_file_metadata(deliveries: DataFrame, origin: str) -> DataFrame:
    """Add ``origin`` and ``bronze_path``, and convert any inline text to binary ``content``."""
    path = F.format_string(
        "feed=%s/partition_date=%s/site=%s/%s",
        sanitize_name("feed"),
        F.col("partition_date").cast("string"),
        sanitize_name("site"),
        sanitize_name("file_name"),
    )
    new_cols = {"origin": F.lit(origin), "bronze_path": path}
    if "file_text" in deliveries.columns:
        new_cols["content"] = F.col("file_text").cast("binary")
    return deliveries.withColumns(new_cols).drop("file_text", "size_bytes")


def needs_date_repartition(rows: DataFrame) -> bool:
    """Return whether writing by landing date without repartitioning would create too many files."""
    task_dates_df = rows.select(
        F.spark_partition_id().alias("task"), F.to_date("landed_at").alias("date")
    )
    count_aggs = F.count("*"), F.count_distinct("task"), F.count_distinct("date")
    n_files, n_tasks, n_dates = task_dates_df.distinct().agg(*count_aggs).first()
    return n_files > _FILES_PER_TASK_OR_DATE * (n_tasks + n_dates)


def by_landing_date(rows: DataFrame, gather: bool) -> DataFrame:
    """Add ``partition_date``. If ``gather``, rebalance so files per date scale with data volume."""
    dated_df = rows.withColumn("partition_date", F.to_date("landed_at"))
    return dated_df.hint("rebalance", "partition_date") if gather else dated_df


def _rows_folder(lake: Lake, feed: str) -> HadoopPath:
    return lake.bronze / "rows" / f"feed={feed}"


def streamed_folder(lake: Lake, feed: str) -> HadoopPath:
    """Return the directory that a feed's ingestion stream appends to."""
    return lake.bronze / "streamed" / f"feed={feed}"


def land_rows(lake: Lake, feed: str, rows: DataFrame, source: str) -> None:
    """Write raw rows, overwriting only partitions with the same ``source`` and landing date."""
    source_partition = F.lit(f"s{hashlib.sha256(source.encode()).hexdigest()[:16]}")
    dated_df = by_landing_date(
        rows.withColumn("source", source_partition), needs_date_repartition(rows)
    )
    writer = dated_df.write.mode("overwrite").partitionBy("partition_date", "source")
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        _rows_folder(lake, feed).path
    )


class BronzeSnapshot:
    """A point-in-time view of Bronze: batch-loaded rows, streamed rows and delivered files.

    ``rows`` maps each feed with data from any of these sources to its raw rows. ``pieces`` holds
    the file splits of the known feeds' CSV files, or None if there are no such files.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        bronze_files = BronzeFiles(lake)
        csv_files_df = bronze_files.located(bronze_files.finished())
        self._feeds_in_files = {
            feed for (feed,) in csv_files_df.select("feed").distinct().collect()
        }
        self.pieces = (
            text_files.plan_file_splits(csv_files_df) if self._feeds_in_files else None
        )
        dfs_by_feed = run_concurrently(
            lake.spark, {feed: partial(self._parts, feed) for feed in FEEDS}
        )
        self.rows = {
            feed: reduce(DataFrame.union, dfs)
            for feed, dfs in dfs_by_feed.items()
            if dfs
        }

    def _parts(self, feed: str) -> list[DataFrame]:
        schema = FEED_TABLES[feed].schema
        spark, dfs = self._lake.spark, []
        for folder in (
            _rows_folder(self._lake, feed),
            streamed_folder(self._lake, feed),
        ):
            if folder.exists():
                tune_task_sizes(spark, folder.path)
                dfs.append(
                    spark.read.schema(schema).parquet(folder.path).select(schema.names)
                )
        if feed in self._feeds_in_files:
            dfs.append(text_files.read_splits(feed, self.pieces))
        return dfs
