"""Model registry with an append-only log of training runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.frames import create_local_df
from airshed.storage.lake import Lake, new_run_id, timestamp

RUN_SCHEMA = (
    "run_id string, run_at timestamp, parameters map<string,string>, features array<string>, "
    "metrics map<string,double>, model_path string"
)


class NoModelError(LookupError):
    """No model has been saved in this lake."""


class ModelRegistry:
    """Stores models and training run records in a lake's Gold layer."""

    def __init__(self, lake: Lake) -> None:
        self._spark = lake.spark
        self._models = lake.gold / "models"
        self._runs = lake.gold / "model_runs"

    def record(
        self,
        parameters: Mapping[str, object],
        features: Sequence[str],
        metrics: Mapping[str, float | None],
        model: PipelineModel | None = None,
    ) -> dict:
        """Append and return a run record. Any model is saved first to avoid a dangling path."""
        run_id = new_run_id()
        model_path = None
        if model is not None:
            model_path = (self._models / run_id).path
            model.save(model_path)
        record = {
            "run_id": run_id,
            "run_at": timestamp(),
            "parameters": dict(parameters),
            "features": list(features),
            "metrics": dict(metrics),
            "model_path": model_path,
        }
        (self._runs / f"{run_id}.json").create_json(record)
        return record

    def runs(self) -> DataFrame:
        """Return all run records."""
        if not self._runs.exists():
            return create_local_df(self._spark, RUN_SCHEMA)
        return self._spark.read.json(self._runs.path, RUN_SCHEMA, multiLine=True)

    def load_latest(self) -> PipelineModel:
        """Load the model from the latest run that saved one."""
        model_runs_df = self.runs().filter(F.col("model_path").isNotNull())
        latest_run = model_runs_df.orderBy(F.desc("run_at")).first()
        if latest_run is None:
            raise NoModelError(f"no model has been saved under {self._models.path}")
        return PipelineModel.load((self._models / latest_run["run_id"]).path)
