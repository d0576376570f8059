"""Append-only streaming jobs: raw Bronze ingestion, and validated or deduplicated readings."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from airshed.cleaning.sensors import (
    READING_SCHEMA,
    clean_polls,
    get_polled_days,
    validate_polls,
)
from airshed.feeds import SENSOR, SENSOR_SERIES
from airshed.operators.frames import create_local_df
from airshed.plans.bronze import (
    by_landing_date,
    needs_date_repartition,
    streamed_folder,
)
from airshed.sources.tables import FEED_TABLES
from airshed.storage.increments import CommitLog, Partitioning, UpsertTable
from airshed.storage.lake import Lake, HadoopPath
from airshed.streaming.job import StreamJob, foreach_increment


def _read_file_sink(sink_dir: HadoopPath, schema: StructType | str) -> DataFrame:
    """Read a file sink's committed rows. Its metadata log excludes files from failed batches."""
    if not sink_dir.exists():
        return create_local_df(sink_dir.spark, schema)
    return sink_dir.spark.read.schema(schema).parquet(sink_dir.path)


class BronzeLanding(StreamJob):
    """Appends every raw row of a feed, unchanged, to Bronze, partitioned by landing date."""

    def __init__(self, lake: Lake, feed: str) -> None:
        self.name, self.feed = f"{feed}_landing", feed
        super().__init__(lake)
        self._rows = streamed_folder(lake, feed)
        self._gather = True

    def start(
        self,
        source_path: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query, skipping the shuffle if draining a backlog clustered by landing date."""
        self._gather = True
        if not trigger_interval and HadoopPath(self.spark, source_path).exists():
            backlog_df = self.spark.read.schema(FEED_TABLES[self.feed].schema).parquet(
                source_path
            )
            self._gather = needs_date_repartition(backlog_df)
        return super().start(source_path, trigger_interval, files_per_batch)

    def sink(self, raw_df: DataFrame) -> DataStreamWriter:
        writer = by_landing_date(raw_df, self._gather).writeStream.partitionBy(
            "partition_date"
        )
        return writer.format("parquet").option("path", self._rows.path)

    def read(self) -> DataFrame:
        schema = StructType(FEED_TABLES[self.feed].schema.fields[:]).add(
            "partition_date", "date"
        )
        return _read_file_sink(self._rows, schema)


def land_feeds(lake: Lake, source_paths: Mapping[str, str]) -> DataFrame:
    """Ingest the available data of all feeds concurrently and return the ``collection_status``."""
    jobs = {feed: BronzeLanding(lake, feed) for feed in source_paths}
    for query in [job.start(source_paths[feed]) for feed, job in jobs.items()]:
        query.awaitTermination()
    return collection_status({feed: job.read() for feed, job in jobs.items()})


def collection_status(feed_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, site count and latest landing time per feed and landing date."""
    tagged_dfs = [
        df.select(F.lit(feed).alias("feed"), "partition_date", "site", "landed_at")
        for feed, df in feed_dfs.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("feed", "partition_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("site").alias("n_sites"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


class ValidatedReadings(StreamJob):
    """Appends every poll that passes validation to a typed table. The job is stateless."""

    name = "screened_readings"
    feed = SENSOR

    def sink(self, raw_df: DataFrame) -> DataStreamWriter:
        writer = validate_polls(raw_df).writeStream
        return writer.format("parquet").option("path", (self.folder / "readings").path)

    def read(self) -> DataFrame:
        return _read_file_sink(self.folder / "readings", READING_SCHEMA)


class DeduplicatedReadings(StreamJob):
    """Appends each cleaned reading exactly once, however late its duplicates arrive.

    Without a watermark, ``dropDuplicates`` state would grow without bound. Instead, each batch is
    anti-joined against the output table's partitions for the days that the batch covers.
    """

    name = "unique_readings"
    feed = SENSOR

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self._journal = CommitLog(self.folder)
        by_day = Partitioning.by_day("created_at")
        self._readings = UpsertTable(
            self.folder / "readings", READING_SCHEMA, by_day, self._journal
        )

    def sink(self, raw_df: DataFrame) -> DataStreamWriter:
        return foreach_increment(raw_df, self.apply)

    def apply(self, increment_id: str, polls_df: DataFrame) -> None:
        """Append the batch's readings that are not already in the table."""
        if self._journal.is_applied(increment_id):
            return
        days = Partitioning.by_day("reading_date").touched_by(get_polled_days(polls_df))
        existing_df = self._readings.read(days)
        new_df = clean_polls(polls_df).join(
            existing_df, SENSOR_SERIES.instant, "left_anti"
        )
        self._journal.commit(increment_id, [self._readings.stage_append(new_df, days)])

    def read(self) -> DataFrame:
        return self._readings.read()
