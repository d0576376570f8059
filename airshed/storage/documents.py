"""Build JSON documents that grow with the data in Spark, rather than on the driver."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.frames import create_local_df
from airshed.storage.lake import HadoopPath


def _json_key(column: str) -> Column:
    return F.concat(F.btrim(F.to_json(F.array(column)), F.lit("[]")), F.lit(":"))


def write_parts(
    entries: DataFrame, header: Mapping[str, Any], parts_dir: HadoopPath
) -> None:
    """Write ``{**header, section: {subject: json}}`` as part files to concatenate in name order.

    ``entries`` has ``section``, ``subject`` and that subject's ``json``. ``header`` must be small
    and non-empty. Each entry is serialized as one line with its own leading delimiters, which
    depend only on whether it is the first entry in its section.
    """
    first_keys = sorted(entries.groupBy("section").agg(F.min("subject")).collect())
    line_prefix = F.lit(",")
    for index, (section, subject) in enumerate(first_keys):
        is_first = (F.col("section") == section) & (F.col("subject") == subject)
        section_prefix = ("}," if index else ",") + json.dumps(section) + ":{"
        line_prefix = F.when(is_first, section_prefix).otherwise(line_prefix)

    lines = entries.select(
        F.lit(1).alias("place"),
        "section",
        "subject",
        F.concat(line_prefix, _json_key("subject"), "json").alias("line"),
    )
    header_line = json.dumps(
        header, ensure_ascii=False, separators=(",", ":")
    ).removesuffix("}")
    envelope = [
        {"place": 0, "line": header_line},
        {"place": 2, "line": "}}" if first_keys else "}"},
    ]
    envelope_df = create_local_df(parts_dir.spark, "place int, line string", envelope)
    document = lines.unionByName(envelope_df, allowMissingColumns=True)
    sorted_lines = document.orderBy("place", "section", "subject").select("line")
    sorted_lines.write.mode("overwrite").text(parts_dir.path)


def join_parts(parts_dir: HadoopPath, targets: Sequence[HadoopPath]) -> list[str]:
    """Stream the part files into a single file at each target and return the target paths."""
    part_names = sorted(
        parts_dir.names("part-*"), key=lambda name: int(name.split("-")[1])
    )
    for target in targets:
        target.write_joined(parts_dir / name for name in part_names)
    return [target.path for target in targets]
