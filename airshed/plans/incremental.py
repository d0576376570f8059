"""Incrementally maintained tables whose update cost scales with the size of the increment.

The result matches a full rebuild regardless of how increments are ordered or split. Only the
affected partitions (days of sensor data, weeks of station data) are read and rewritten.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.analytics import stations
from airshed.cleaning.sensors import (
    FEATURE_LOOKBACK_ROWS,
    READING_SCHEMA,
    add_sensor_features,
    get_polled_days,
    validate_polls,
)
from airshed.cleaning.stations import validate_main_station
from airshed.feeds import SENSOR_SERIES, STATION_SERIES
from airshed.functions.calendar import calendar_columns, timestamp_ntz_literal
from airshed.functions.numeric import holds
from airshed.operators.frames import create_local_df
from airshed.operators.ranking import first_per_key
from airshed.operators.series import SeriesSpec, deduplicate_into_blocks
from airshed.session import run_concurrently
from airshed.storage.increments import (
    CommitLog,
    Partitioning,
    StagedPartitions,
    UpsertTable,
)
from airshed.storage.lake import Lake, HadoopPath
from airshed.storage.tables import Workspace


class IncrementalTable(ABC):
    """A table updated from increments of raw rows, each applied exactly once."""

    row_id: str
    table: UpsertTable
    journal: CommitLog

    def read(self) -> DataFrame:
        """Read the table as of the last committed increment."""
        return self.table.read()

    def apply(self, increment_name: str, raw_df: DataFrame, **progress: object) -> None:
        """Apply an increment unless one with the same name has already been committed."""
        if not self.journal.is_applied(increment_name):
            with Workspace(self.table.location.spark, "increment") as workspace:
                self.journal.commit(
                    increment_name, self._stage(raw_df, workspace), **progress
                )

    def catch_up(self, raw_df: DataFrame, increments: int = 1) -> list[str]:
        """Apply new rows in up to ``increments`` batches by landing time; return the batch names.

        A row is new if its ID is above the ID high-water mark, regardless of when it landed, or if
        it landed after the landing-time high-water mark. Both marks advance only with a call's last
        increment, so a retry after an interruption considers the same rows again.
        """
        row_id = F.col(self.row_id)
        landed_at = F.col("landed_at")
        id_watermarks, time_watermarks = [], []
        if checkpoint := self.journal.progress():
            id_watermarks = [checkpoint["row_id"]]
            time_watermarks = [datetime.fromisoformat(checkpoint["landed_at"])]
            raw_df = raw_df.filter(
                (row_id > id_watermarks[0])
                | (landed_at > timestamp_ntz_literal(time_watermarks[0]))
            )
        names = []
        bounds = _compute_increment_bounds(raw_df, self.row_id, increments)
        for cutoff, min_id, max_id, n_rows in bounds:
            names.append(
                f"{n_rows} rows with ids {min_id} to {max_id}, landed by {cutoff}"
            )
            id_watermarks.append(max_id)
            watermarks = {
                "row_id": max(id_watermarks),
                "landed_at": max([*time_watermarks, cutoff]).isoformat(),
            }
            # Filter on IDs too: Parquet can skip row groups by ID, but not by timestamp_ntz.
            increment_df = raw_df.filter(
                row_id.between(min_id, max_id)
                & (landed_at <= timestamp_ntz_literal(cutoff))
            )
            self.apply(
                names[-1],
                increment_df,
                **(watermarks if len(names) == len(bounds) else {}),
            )
            raw_df = raw_df.filter(landed_at > timestamp_ntz_literal(cutoff))
        return names

    @abstractmethod
    def _stage(self, raw_df: DataFrame, workspace: Workspace) -> list[StagedPartitions]:
        """Stage the new partitions of every table that the increment changes."""


def _compute_increment_bounds(
    raw_df: DataFrame, row_id: str, increments: int
) -> list[tuple]:
    """Return each increment's ``landed_at`` cutoff, minimum ID, maximum ID and row count.

    Cutoffs are chosen so that increments have roughly the same number of deliveries.
    """
    quantiles = [i / increments for i in range(1, increments + 1)]
    cutoff_aggs = F.approx_percentile("landed_at", quantiles), F.max("landed_at")
    quantile_times, max_landed_at = (
        raw_df.select("landed_at").distinct().agg(*cutoff_aggs).first()
    )
    if max_landed_at is None:
        return []
    cutoffs = [
        timestamp_ntz_literal(cutoff)
        for cutoff in (*quantile_times[:-1], max_landed_at)
    ]
    row_cutoff = F.coalesce(
        *[F.when(F.col("landed_at") <= cutoff, cutoff) for cutoff in cutoffs]
    )
    bounds_df = raw_df.groupBy(row_cutoff).agg(
        F.min(row_id), F.max(row_id), F.count("*")
    )
    return sorted(map(tuple, bounds_df.collect()))


class SensorSilver(IncrementalTable):
    """The sensor Silver table, with late-arriving readings merged in event-time order.

    A new reading changes the features of its sensor's next few readings and depends on the previous
    few. Those can be any number of days away, so an index of row counts per sensor and day
    determines exactly which days to read and which to rewrite.
    """

    row_id = "reading_id"

    _DAY = ["sensor_location", "reading_date"]

    def __init__(self, lake: Lake) -> None:
        folder = lake.live / "sensor_silver"
        schema = add_sensor_features(create_local_df(lake.spark, READING_SCHEMA)).schema
        self.journal = CommitLog(folder)
        self.table = UpsertTable(
            folder / "readings",
            schema,
            Partitioning.by_day("created_at"),
            self.journal,
            derived=calendar_columns("created_at"),
        )
        self._index = UpsertTable(
            folder / "days",
            "sensor_location string, reading_date date, n_rows bigint",
            Partitioning.by_week("reading_date"),
            self.journal,
        )

    def _stage(self, raw_df: DataFrame, workspace: Workspace) -> list[StagedPartitions]:
        incoming_df = validate_polls(raw_df).withColumn("rewritten", F.lit(True))
        affected_days_df = workspace.keep(self._affected_days(get_polled_days(raw_df)))
        date_flags_df = affected_days_df.groupBy(
            F.col("reading_date").cast("string")
        ).agg(F.bool_or("rewritten"))
        affected_dates = dict(date_flags_df.collect())
        rewrite_dates = {
            date for date, needs_rewrite in affected_dates.items() if needs_rewrite
        }

        context_df = (
            _with_reading_date(self.table.read(affected_dates))
            .join(affected_days_df, self._DAY)
            .select(incoming_df.columns)
        )
        deduplicated_df = deduplicate_into_blocks(
            context_df.unionByName(incoming_df), SENSOR_SERIES, "reading_id"
        )
        recomputed_df = (
            add_sensor_features(deduplicated_df).filter("rewritten").drop("rewritten")
        )
        unchanged_df = (
            _with_reading_date(self.table.read(rewrite_dates))
            .join(affected_days_df.filter("rewritten"), self._DAY, "left_anti")
            .drop("reading_date")
        )
        staged = self.table.stage(
            unchanged_df.unionByName(recomputed_df), rewrite_dates
        )

        grouped_by_day = _with_reading_date(self.table.read_staged(staged)).groupBy(
            self._DAY
        )
        counts_df = workspace.keep(grouped_by_day.agg(F.count("*").alias("n_rows")))
        return [staged, self._index.stage_upsert(counts_df, self._DAY)]

    def _affected_days(self, incoming_df: DataFrame) -> DataFrame:
        """Return the sensor days within lookback range of a new reading, in either direction.

        Days on or after that reading are flagged ``rewritten``; earlier days are only context.
        """
        incoming_days_df = incoming_df.select(self._DAY).withColumns(
            {"n_rows": F.lit(0), "touched": F.lit(True)}
        )
        days_df = (
            self._index.read()
            .withColumn("touched", F.lit(False))
            .unionByName(incoming_days_df)
            .groupBy(self._DAY)
            .agg(F.max("n_rows").alias("n_rows"), F.bool_or("touched").alias("touched"))
        )
        sort_orders = {
            "rewritten": F.asc("reading_date"),
            "is_context": F.desc("reading_date"),
        }
        for flag_col, sort_order in sort_orders.items():
            sensor_window = Window.partitionBy("sensor_location").orderBy(sort_order)
            running_count = F.col("rows_passed")
            count_at_last_update = F.max(F.when(F.col("touched"), running_count)).over(
                sensor_window
            )
            rows_between = running_count - F.col("n_rows") - count_at_last_update
            days_df = days_df.withColumn(
                "rows_passed", F.sum("n_rows").over(sensor_window)
            )
            days_df = days_df.withColumn(
                flag_col, holds(rows_between < FEATURE_LOOKBACK_ROWS)
            )
        return days_df.filter(F.col("rewritten") | F.col("is_context")).select(
            *self._DAY, "rewritten"
        )


def _with_reading_date(readings_df: DataFrame) -> DataFrame:
    return readings_df.withColumn("reading_date", F.to_date("created_at"))


class Rollup(IncrementalTable):
    """Aggregates per series and period over deduplicated readings, including late-arriving ones.

    Aggregates alone cannot retract a row superseded by a lower-ID duplicate, so the few columns
    they need are appended to a ledger table. An increment recomputes only the periods it affects.
    """

    series: SeriesSpec
    period: str
    schema: str
    partition_by: Callable[[str], Partitioning] = Partitioning.by_week

    def __init__(self, folder: HadoopPath) -> None:
        self._ledger = folder / "ledger"
        self.journal = CommitLog(folder)
        self.table = UpsertTable(
            folder / "figures",
            self.schema,
            self.partition_by(self.period),
            self.journal,
        )

    @abstractmethod
    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Validate raw rows and select the row ID, series columns and required measures."""

    @abstractmethod
    def period_of(self, time_col: str) -> Column:
        """Return the period containing ``time_col``. Periods must be at most one day long."""

    @abstractmethod
    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate prepared, deduplicated rows into table rows; a period may produce none."""

    def _stage(self, raw_df: DataFrame, workspace: Workspace) -> list[StagedPartitions]:
        time_col = self.series.time
        group_keys = [self.period, *self.series.keys]
        incoming_df = workspace.keep(self._first_copies(self.prepare(raw_df)))
        ledger = UpsertTable(
            self._ledger, incoming_df.schema, self.partition_by(time_col), self.journal
        )
        partitions = ledger.partitioning.touched_by(incoming_df)
        existing_df = ledger.read(partitions)

        period_exprs = {self.period: self.period_of(time_col)}
        affected_keys_df = (
            incoming_df.withColumns(period_exprs).select(group_keys).distinct()
        )
        context_df = (
            existing_df.withColumns(period_exprs)
            .join(affected_keys_df, group_keys, "left_semi")
            .drop(self.period)
        )
        recomputed_df = self.summarise(
            self._first_copies(context_df.unionByName(incoming_df))
        )
        unchanged_df = self.table.read(partitions).join(
            affected_keys_df, group_keys, "left_anti"
        )
        write_tasks = {
            "ledger": partial(ledger.stage_append, incoming_df, partitions),
            "figures": partial(
                self.table.stage, unchanged_df.unionByName(recomputed_df), partitions
            ),
        }
        return list(run_concurrently(self._ledger.spark, write_tasks).values())

    def _first_copies(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.series.instant, self.row_id)


class StationDailyRollup(Rollup):
    """Daily aggregates for each site's main station."""

    series = STATION_SERIES
    row_id = "sheet_row_id"
    period = "reading_date"
    schema = (
        "site string, reading_date date, n_rows bigint, n_over bigint, pm25_mean double, "
        "pm25_max double, rain_sum double"
    )

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake.live / "station_days")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return validate_main_station(raw_df).select(
            self.row_id, *self.series.instant, "pm25", "rain"
        )

    def period_of(self, time_col: str) -> Column:
        return F.to_date(time_col)

    def summarise(self, df: DataFrame) -> DataFrame:
        return stations.aggregate_site_days(df)
