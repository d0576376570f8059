"""Dashboard document sections and their serialization to Parquet and JSON.

A section is a single aggregate. Each of its rows becomes a *point*: the metrics for one subject (a
site or a sensor) at one position on the section's axes. Points are persisted once, and both the
flat metrics table and the JSON document are derived from them, which keeps the two consistent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from airshed.session import run_concurrently
from airshed.storage.documents import join_parts, write_parts
from airshed.storage.lake import HadoopPath

ALL_SITES = "all"

_CONTENTS_FILE = "contents.json"
_POINT_SCHEMA = (
    "section string, subject string, position array<string>, "
    "figures array<struct<item:string,value:double>>, json string"
)


@dataclass(frozen=True)
class Section:
    """An aggregated DataFrame and the settings used to publish it.

    ``subject`` is the site or sensor column (None for the whole network), ``axes`` are the sort
    columns within a subject and ``figures`` are the metric columns. ``labels`` appear only in the
    JSON document, where metrics are rounded to ``digits`` decimal places (None disables rounding).
    """

    name: str
    rows: DataFrame
    subject: str | None
    figures: Sequence[str]
    axes: Sequence[str] = ()
    labels: Sequence[str] = ()
    digits: int | None = 2

    def points(self) -> DataFrame:
        """Convert the section's rows to the common point schema."""
        column_types = {field.name: field.dataType for field in self.rows.schema}
        axis_strings = [F.col(axis).cast("string") for axis in self.axes]
        sort_keys = [
            (
                F.lpad(text, 10, "0")
                if isinstance(column_types[axis], IntegerType)
                else text
            )
            for axis, text in zip(self.axes, axis_strings)
        ]

        metric_structs, display_cols = [], []
        for name in self.figures:
            item = F.concat_ws(
                "/", *axis_strings, *([F.lit(name)] if len(self.figures) > 1 else [])
            )
            metric_structs.append(
                F.struct(item.alias("item"), F.col(name).cast("double").alias("value"))
            )
            should_round = self.digits is not None and isinstance(
                column_types[name], DoubleType
            )
            display_cols.append(
                F.bround(name, self.digits).alias(name) if should_round else F.col(name)
            )

        record = F.struct(*self.axes, *self.labels, *display_cols)
        return self.rows.select(
            F.lit(self.name).alias("section"),
            (F.col(self.subject) if self.subject else F.lit(ALL_SITES)).alias(
                "subject"
            ),
            F.array(*sort_keys).cast("array<string>").alias("position"),
            F.array(*metric_structs).alias("figures"),
            F.to_json(record, {"ignoreNullFields": "false"}).alias("json"),
        )


def store_points(sections: Sequence[Section], folder: HadoopPath) -> DataFrame:
    """Write the sections concurrently, one subfolder each, and return their combined points."""

    def write_section(section: Section) -> None:
        section.points().write.mode("overwrite").parquet((folder / section.name).path)

    jobs = {section.name: partial(write_section, section) for section in sections}
    run_concurrently(folder.spark, jobs)
    (folder / _CONTENTS_FILE).write_json({"sections": list(jobs)})
    return load_points(folder)


def load_points(folder: HadoopPath) -> DataFrame:
    """Load the points of the sections most recently written to a folder."""
    paths = [
        (folder / name).path
        for name in (folder / _CONTENTS_FILE).read_json()["sections"]
    ]
    return folder.spark.read.schema(_POINT_SCHEMA).parquet(*paths)


def flatten_metrics(points: DataFrame) -> DataFrame:
    """Return one row per unrounded metric: ``section``, ``subject``, ``item`` and ``value``."""
    return points.select("section", "subject", F.inline("figures"))


def publish(
    points: DataFrame,
    header: Mapping[str, Any],
    parts_dir: HadoopPath,
    targets: Sequence[HadoopPath],
) -> list[str]:
    """Write the JSON document ``{**header, section: {subject: ...}}`` and return its output paths.

    Each subject maps to a sorted list of records if its section has axes, otherwise to a single
    record. List length is bounded by the axes, which are either fixed or calendar-based.
    """
    records = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "json")))["json"], ","
    )
    json_array = F.concat(F.lit("["), records, F.lit("]"))
    has_axes = F.max(F.size("position")) > 0
    json_by_subject = points.groupBy("section", "subject").agg(
        F.when(has_axes, json_array).otherwise(records).alias("json")
    )
    write_parts(json_by_subject, header, parts_dir)
    return join_parts(parts_dir, targets)
