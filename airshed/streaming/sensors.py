"""Stateful streaming jobs that track each sensor's latest reading and detect stuck sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airshed.cleaning.sensors import validate_polls
from airshed.feeds import SENSOR, SENSOR_SERIES
from airshed.functions import riding
from airshed.functions.rolling import FROZEN_WINDOW_SIZE, is_frozen
from airshed.operators.ranking import top_per_key
from airshed.operators.series import filter_in_order_rows, with_lookback_columns
from airshed.storage.increments import CommitLog, Partitioning, UpsertTable
from airshed.storage.lake import Lake
from airshed.storage.tables import Workspace
from airshed.streaming.job import StreamJob, foreach_increment


class CurrentConditions(StreamJob):
    """Maintains each sensor's latest reading and riding advice for the rider's "now" screen.

    The streaming aggregation keeps one reading per sensor in state and aggregates partially before
    the shuffle. Only the sensors present in a batch are upserted.
    """

    name = "current_conditions"
    feed = SENSOR

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self._journal = CommitLog(self.folder)
        self._sensors = UpsertTable(
            self.folder / "sensors",
            "sensor_location string, site string, reading_id bigint, created_at timestamp_ntz, "
            "aqi double, pm25 double, temperature double, favourable boolean, jacket string",
            Partitioning.by_hash("sensor_location"),
            self._journal,
        )

    def sink(self, raw_df: DataFrame) -> DataStreamWriter:
        reading = F.struct(
            "site", "reading_id", "created_at", "aqi", "pm25", "temperature"
        )
        latest_then_lowest_id = F.struct("created_at", F.bitwise_not("reading_id"))
        conditions_df = (
            validate_polls(raw_df)
            .groupBy("sensor_location")
            .agg(F.max_by(reading, latest_then_lowest_id).alias("newest"))
            .select("sensor_location", "newest.*")
            .withColumn(
                "favourable", riding.is_favourable(F.col("aqi"), F.col("temperature"))
            )
            .withColumn("jacket", riding.recommend_jacket(F.col("temperature")))
        )
        return foreach_increment(conditions_df, self._upsert).outputMode("update")

    def _upsert(self, increment_id: str, updates_df: DataFrame) -> None:
        # Spark commits its state as the batch is computed, so materialise it even on a replay.
        with Workspace(self.spark, "batch") as workspace:
            updates_df = workspace.keep(updates_df)
            if not self._journal.is_applied(increment_id):
                staged = self._sensors.stage_upsert(updates_df, ["sensor_location"])
                self._journal.commit(increment_id, [staged])

    def read(self) -> DataFrame:
        return self._sensors.read()


class StuckSensorAlerts(StreamJob):
    """Emits one alert when a sensor reports the same AQI for the sixth consecutive time.

    Files must arrive in ``reading_id`` order. A reading is accepted only if it is newer than all
    previous readings from its sensor. The last six accepted readings per sensor are stored and
    prepended to the next batch. This distributes a high-volume sensor across tasks as in a batch
    job, whereas per-key state would process its entire backlog in a single task.
    """

    name = "frozen_alerts"
    feed = SENSOR

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self._journal = CommitLog(self.folder)
        self._alerts = UpsertTable(
            self.folder / "alerts",
            "sensor_location string, alert_at timestamp_ntz, started_at timestamp_ntz, "
            "reading_id bigint, aqi double",
            Partitioning.by_month("alert_at"),
            self._journal,
        )
        self._open_runs = UpsertTable(
            self.folder / "last_readings",
            "sensor_location string, created_at timestamp_ntz, reading_id bigint, aqi double",
            Partitioning.by_hash("sensor_location"),
            self._journal,
        )

    def sink(self, raw_df: DataFrame) -> DataStreamWriter:
        return foreach_increment(
            validate_polls(raw_df).select(self._open_runs.schema.names), self._advance
        )

    def _advance(self, increment_id: str, readings_df: DataFrame) -> None:
        if self._journal.is_applied(increment_id):
            return
        buckets = self._open_runs.partitioning.touched_by(readings_df)
        previous_df = self._open_runs.read(buckets).withColumn("is_new", F.lit(False))
        combined_df = previous_df.unionByName(
            readings_df.withColumn("is_new", F.lit(True))
        )
        series = SENSOR_SERIES.measured_on(readings_df)
        with Workspace(self.spark, "batch") as workspace:
            in_order_df = workspace.keep(
                filter_in_order_rows(combined_df, series, "reading_id")
            )
            flagged_df = with_lookback_columns(
                in_order_df, series, FROZEN_WINDOW_SIZE, _build_stuck_run_columns
            )
            alerts_df = flagged_df.filter(F.col("is_new") & F.col("completes_run"))
            alerts_df = workspace.keep(
                alerts_df.withColumnRenamed("created_at", "alert_at")
            )
            latest_df = top_per_key(
                in_order_df, series.keys, [F.desc("created_at")], FROZEN_WINDOW_SIZE
            )
            changes = [
                self._alerts.stage_append(
                    alerts_df, self._alerts.partitioning.touched_by(alerts_df)
                ),
                self._open_runs.stage(latest_df, buckets),
            ]
            self._journal.commit(increment_id, changes)

    def read(self) -> DataFrame:
        return self._alerts.read()


def _build_stuck_run_columns(window: WindowSpec) -> dict[str, Column]:
    """Build columns that flag exactly the sixth reading of a stuck run and give its start time."""
    run_started_earlier = (
        F.lag("aqi", FROZEN_WINDOW_SIZE).over(window).eqNullSafe(F.col("aqi"))
    )
    return {
        "completes_run": is_frozen("aqi", window) & ~run_started_earlier,
        "started_at": F.lag("created_at", FROZEN_WINDOW_SIZE - 1).over(window),
    }
