"""Source, checkpoint and trigger handling shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airshed.sources.sizing import tune_task_sizes
from airshed.sources.tables import FEED_TABLES
from airshed.storage.lake import Lake


class StreamJob(ABC):
    """Base class for jobs that stream the Parquet files of a raw ``feed`` into a lake table.

    The checkpoint is stored next to the table, so a restarted job resumes where it stopped.
    """

    name: str
    feed: str

    def __init__(self, lake: Lake) -> None:
        self.spark = lake.spark
        self.folder = lake.live / self.name

    @abstractmethod
    def sink(self, raw_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the raw stream and return its writer."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def start(
        self,
        source_path: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream a file or directory every ``trigger_interval``, or else with ``availableNow``."""
        tune_task_sizes(self.spark, source_path)
        schema = FEED_TABLES[self.feed].schema
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.sink(
                reader.parquet(_to_glob_pattern(source_path)).select(schema.names)
            )
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def drain(self, source_path: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(source_path, files_per_batch=files_per_batch).awaitTermination()
        return self.read()


def foreach_increment(
    stream_df: DataFrame, process_batch: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch with an increment ID that is stable on replay."""
    return stream_df.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(f"batch-{batch_id:010}", df)
    )


def _to_glob_pattern(path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or pattern."""
    path = path.rstrip("/")
    return (
        path.removesuffix(".parquet") + ".{parquet}"
        if path.endswith(".parquet")
        else path
    )
