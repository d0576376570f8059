"""Path-based readers for raw feeds stored as Parquet or CSV exports."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.feeds import SENSOR, SENSOR_NUMBERS, SENSOR_REQUIRED, STATION, STATUS_OK
from airshed.functions.parsing import parse_number
from airshed.operators.frames import (
    MissingColumnsError,
    conform_to_schema,
    require_columns,
)
from airshed.sources import sensor_files, text_files
from airshed.sources.sizing import tune_task_sizes
from airshed.sources.tables import FEED_TABLES
from airshed.storage.lake import HadoopPath
from airshed.storage.raw_files import fetch_splits

log = logging.getLogger(__name__)

DEFAULT_SITE = "default"

_REQUIRED_COLUMNS = {SENSOR: SENSOR_REQUIRED, STATION: ["sheet_time"]}


def existing_paths(
    spark: SparkSession, paths: Mapping[str, str | None]
) -> dict[str, str]:
    """Return the source paths that exist, skipping missing ones with a warning."""
    available_paths = {}
    for name, path in paths.items():
        if path and HadoopPath(spark, path).exists():
            available_paths[name] = path
        elif path:
            log.warning("skipping the %s source: nothing found at %s", name, path)
    return available_paths


def resolve_text_glob(spark: SparkSession, path: str) -> str | None:
    """Return a glob for a CSV path or a directory containing CSV files, otherwise None."""
    if path.lower().endswith(".csv"):
        return path
    csv_glob = HadoopPath(spark, path) / "*.csv"
    return csv_glob.path if csv_glob.exists() else None


def _read_exports(spark: SparkSession, feed: str, pattern: str, site: str) -> DataFrame:
    splits = text_files.plan_file_splits(
        text_files.list_files(spark, feed, pattern, site)
    )
    if feed == SENSOR:
        header_splits = splits.filter(F.col("start") == 0).withColumn(
            "end", F.col("start")
        )
        headers = sensor_files.check_headers(fetch_splits(header_splits))
        if rejected := headers.filter(~F.col("accepted")).orderBy("file_id").first():
            missing = ", ".join(rejected["missing_required"])
            raise MissingColumnsError(
                f"{rejected['file_name']} lacks mandatory columns: {missing}"
            )
    return text_files.read_splits(feed, splits)


def read_feed(
    spark: SparkSession, feed: str, path: str, site: str = DEFAULT_SITE
) -> DataFrame:
    """Read a feed into its raw table schema, from CSV (see ``resolve_text_glob``) or Parquet.

    Raises an error listing any missing required columns. Missing measures are null. For CSV input,
    and for Parquet input without the corresponding columns, the site defaults to ``site``, row IDs
    follow file order and ``landed_at`` is the file modification time.
    """
    if pattern := resolve_text_glob(spark, path):
        return _read_exports(spark, feed, pattern, site)
    tune_task_sizes(spark, path)
    df = spark.read.parquet(path)
    require_columns(df, _REQUIRED_COLUMNS[feed])

    schema = FEED_TABLES[feed].schema
    defaults = {
        "landed_at": text_files.file_modified_at(),
        "site": F.lit(site),
        "a_pm25_status": F.lit(STATUS_OK),
        schema.names[0]: F.monotonically_increasing_id(),
    }
    missing_columns = set(schema.names) - set(df.columns)
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    column_exprs = {
        name: default for name, default in defaults.items() if name in missing_columns
    }
    column_exprs |= {
        name: parse_number(name) for name in SENSOR_NUMBERS if name in string_columns
    }
    return conform_to_schema(df.withColumns(column_exprs), schema)


def read_feeds(
    spark: SparkSession, paths: Mapping[str, str | None], site: str = DEFAULT_SITE
) -> dict[str, DataFrame]:
    """Call ``read_feed`` for each feed whose source path exists."""
    available_paths = existing_paths(spark, paths)
    return {
        feed: read_feed(spark, feed, path, site)
        for feed, path in available_paths.items()
    }
