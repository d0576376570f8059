"""Parquet tables with incremental, crash-safe updates at the partition level.

Each table supports a single writer at a time. Tables are partitioned by day, week, month or hash
bucket, with a bounded number of subdirectories per partition. This keeps the directory count low
regardless of table size or the number of increments applied.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.functions.calendar import month_start, week_start
from airshed.operators.frames import as_schema, create_local_df
from airshed.storage.lake import HadoopPath, timestamp

_COPY = "copy"
_IS_ROW = "_is_row"

# A stream replays only its last micro-batch, and reapplying an older increment is a no-op.
_MAX_RETAINED_INCREMENTS = 100

# Maximum number of segments per partition; the next append triggers compaction.
_PIECES = 8


@dataclass(frozen=True)
class Partitioning:
    """Maps a row to its ``<name>=<value>`` partition. The value is derived from the row's key."""

    name: str
    value: Column

    @classmethod
    def by_day(cls, time_col: str) -> Partitioning:
        """Partition by day, for feeds delivered hourly."""
        return cls("day_start", F.to_date(time_col).cast("string"))

    @classmethod
    def by_week(cls, time_col: str) -> Partitioning:
        """Partition by week, for feeds delivered daily."""
        return cls("week_start", week_start(time_col).cast("string"))

    @classmethod
    def by_month(cls, time_col: str) -> Partitioning:
        """Partition by calendar month."""
        return cls("month_start", month_start(time_col).cast("string"))

    @classmethod
    def by_hash(cls, key: str, num_buckets: int = 16) -> Partitioning:
        """Hash-partition on ``key`` into a fixed number of buckets."""
        return cls("bucket", F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("string"))

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {row[0] for row in df.select(self.value).distinct().collect()}


@dataclass(frozen=True)
class StagedPartitions:
    """A table's written but uncommitted partitions, each mapped to the copy that holds its data."""

    table: str
    copies: Mapping[str, str]


class CommitLog:
    """Tracks the increments committed to a group of ``UpsertTable``s.

    Each entry records the current copy of every partition, so an increment is atomic across its
    tables: if the job fails before the commit, none of them change. Entries alternate between two
    files, so if a crash truncates one, the other remains valid.
    """

    def __init__(self, base_dir: HadoopPath) -> None:
        self._entries = base_dir / "journal"

    def is_applied(self, increment: str) -> bool:
        """Return whether ``increment`` is among the recently committed increments."""
        return increment in self._state()["increments"]

    def last_increment(self, prefix: str = "") -> str | None:
        """Return the latest committed increment whose name starts with ``prefix``, if any."""
        names = reversed(self._state()["increments"])
        return next((name for name in names if name.startswith(prefix)), None)

    def progress(self) -> dict[str, Any]:
        """Return the latest checkpoint of how far the input has been read."""
        return self._state()["progress"]

    def current_copies(self, table: str) -> dict[str, str]:
        """Return a mapping from each partition of ``table`` to its current copy."""
        return self._state()["tables"].get(table, {})

    def commit(
        self, increment: str, changes: Sequence[StagedPartitions], **progress: Any
    ) -> None:
        """Atomically publish the staged partitions and mark the increment as applied."""
        state = self._state()
        for change in changes:
            state["tables"].setdefault(change.table, {}).update(change.copies)
        state["progress"].update(progress)
        state["increments"] = [*state["increments"], increment][
            -_MAX_RETAINED_INCREMENTS:
        ]
        state |= {"number": state["number"] + 1, "at": timestamp()}
        (self._entries / f"{state['number'] % 2}.json").write_json(state)

    def _state(self) -> dict:
        entries = [{"number": 0, "increments": [], "progress": {}, "tables": {}}]
        for file in self._entries.glob("[01].json"):
            with suppress(ValueError):
                entries.append(file.read_json())
        return max(entries, key=lambda entry: entry["number"])


class UpsertTable:
    """A table whose partition overwrites and appends are committed through a ``CommitLog``.

    Spark cannot overwrite a directory atomically, so each partition has two slots. Overwrites go
    to the inactive slot, which a commit then activates. Readers never see a partial increment,
    and their DataFrames stay valid while the next increment is applied. A copy is identified by
    its slot and last segment: ``a2`` consists of the subdirectories ``a0``, ``a1`` and ``a2``.

    The ``derived`` columns are computed from the other columns only after the shuffle and sort.
    """

    def __init__(
        self,
        location: HadoopPath,
        schema: StructType | str,
        partitioning: Partitioning,
        commit_log: CommitLog,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        self.location = location
        self.schema = as_schema(schema)
        self.partitioning = partitioning
        self._journal = commit_log
        self._derived = dict(derived or {})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows of the whole table, or only of the given partitions."""
        current_copies = self._journal.current_copies(self.location.name)
        selected = (
            current_copies.keys()
            if partitions is None
            else current_copies.keys() & partitions
        )
        return self._scan(
            {partition: current_copies[partition] for partition in selected}
        )

    def read_staged(self, staged: StagedPartitions) -> DataFrame:
        """Read partitions that are staged but not yet committed."""
        return self._scan(staged.copies)

    def stage(self, df: DataFrame, partitions: Collection[str]) -> StagedPartitions:
        """Stage a full overwrite of ``partitions`` with ``df``."""
        current_copies = self._journal.current_copies(self.location.name)
        return self._write(
            df, {part: _alternate_slot(current_copies.get(part)) for part in partitions}
        )

    def stage_append(
        self, df: DataFrame, partitions: Collection[str]
    ) -> StagedPartitions:
        """Stage ``df`` as a new segment of ``partitions``, compacting any at the segment limit."""
        current_copies = self._journal.current_copies(self.location.name)
        copies = {part: _next_segment(current_copies.get(part)) for part in partitions}
        to_compact_df = self.read(
            [part for part, copy in copies.items() if copy.endswith("0")]
        )
        return self._write(
            to_compact_df.unionByName(df.select(self.schema.names)), copies
        )

    def stage_upsert(
        self, updates_df: DataFrame, keys: Sequence[str]
    ) -> StagedPartitions:
        """Stage an upsert of ``updates_df`` on ``keys``, rewriting only the affected partitions."""
        partitions = self.partitioning.touched_by(updates_df)
        unchanged_df = self.read(partitions).join(updates_df, list(keys), "left_anti")
        return self.stage(unchanged_df.unionByName(updates_df), partitions)

    def _write(self, df: DataFrame, copies: Mapping[str, str]) -> StagedPartitions:
        """Overwrite the last segment of each copy, as one file if small or several if large."""
        partition_col = self.partitioning.name
        input_cols = [
            column for column in self.schema.names if column not in self._derived
        ]
        data_df = df.select(
            *input_cols,
            self.partitioning.value.alias(partition_col),
            F.lit(True).alias(_IS_ROW),
        )
        # Add a placeholder row per partition so Spark also overwrites segments that end up empty.
        placeholder_df = create_local_df(
            df.sparkSession,
            f"{partition_col} string",
            [{partition_col: part} for part in copies],
        )
        copy_exprs = [
            F.when(
                F.col(partition_col).isin(
                    [part for part in copies if copies[part] == copy]
                ),
                copy,
            )
            for copy in set(copies.values())
        ]
        partition_error = F.raise_error(
            "a row lies outside the partitions being staged"
        ).cast("string")
        output_df = data_df.unionByName(placeholder_df, allowMissingColumns=True)
        output_df = output_df.withColumn(
            _COPY, F.coalesce(*copy_exprs, partition_error)
        ).hint("rebalance", partition_col)
        if self._derived:
            derived_df = output_df.sortWithinPartitions(
                partition_col, _COPY
            ).withColumns(self._derived)
            output_df = derived_df.select(
                *self.schema.names, _IS_ROW, partition_col, _COPY
            )
        writer = output_df.write.partitionBy(partition_col, _COPY).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.location.path)
        return StagedPartitions(self.location.name, copies)

    def _scan(self, copies: Mapping[str, str]) -> DataFrame:
        """Read only the given copies, avoiding a file listing of the rest of the table."""
        if not copies:
            return create_local_df(self.location.spark, self.schema)
        segment_paths = [
            (
                self.location
                / f"{self.partitioning.name}={part}/{_COPY}={slot}{segment}"
            ).path
            for part, (slot, last_segment) in sorted(copies.items())
            for segment in range(int(last_segment) + 1)
        ]
        read_schema = StructType(self.schema.fields[:]).add(_IS_ROW, "boolean")
        reader = self.location.spark.read.schema(read_schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*segment_paths).filter(_IS_ROW).select(self.schema.names)


def _alternate_slot(copy: str | None) -> str:
    return "b0" if copy and copy.startswith("a") else "a0"


def _next_segment(copy: str | None) -> str:
    if copy and int(copy[1]) + 1 < _PIECES:
        return f"{copy[0]}{int(copy[1]) + 1}"
    return _alternate_slot(copy)
