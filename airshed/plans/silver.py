"""Silver layer: build each feed's cleaned, feature-enriched table from raw rows or Bronze."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.cleaning.sensors import add_sensor_features, validate_polls
from airshed.cleaning.stations import add_station_features, validate_main_station
from airshed.feeds import FEEDS, SENSOR, SENSOR_SERIES, STATION_SERIES
from airshed.functions.numeric import percent
from airshed.operators.frames import create_local_df
from airshed.operators.ranking import first_per_key
from airshed.operators.series import SeriesSpec, deduplicate_into_blocks
from airshed.plans.bronze import BronzeFiles, BronzeSnapshot
from airshed.session import run_concurrently
from airshed.sources import text_files
from airshed.sources.inputs import DEFAULT_SITE
from airshed.storage.lake import Lake, timestamp
from airshed.storage.raw_files import fetch_splits
from airshed.storage.tables import StoredTable, find_table, load_table, write_table

log = logging.getLogger(__name__)

# When files are cleaned per site, key by site too so same-named sensors are not merged.
_SENSOR_WITHIN_SITE = replace(SENSOR_SERIES, keys=("site", "sensor_location"))

_FILE_STATS_SCHEMA = "uri string, accepted boolean, n_raw bigint, n_kept bigint, n_frozen bigint, pm25_mean double"


def transform_to_silver(
    feed: str, raw_df: DataFrame, sensor_spec: SeriesSpec = SENSOR_SERIES
) -> DataFrame:
    """Validate and deduplicate a feed's raw rows, then add its feature columns."""
    if feed == SENSOR:
        return add_sensor_features(
            deduplicate_into_blocks(validate_polls(raw_df), sensor_spec, "reading_id"),
            sensor_spec,
        )
    hourly_df = deduplicate_into_blocks(
        validate_main_station(raw_df), STATION_SERIES, "sheet_row_id"
    )
    return add_station_features(hourly_df)


def load_silver(lake: Lake, feed: str, fmt: str = "parquet") -> StoredTable:
    """Load a feed's Silver table, falling back to the other format; raise if neither exists."""
    return load_table(lake.silver / feed, fmt)


def load_available_silver(lake: Lake, fmt: str = "parquet") -> dict[str, StoredTable]:
    """Load the existing Silver tables, keyed by feed, and log a warning for each missing one."""
    tables = {}
    for feed in FEEDS:
        if table := find_table(lake.silver / feed, fmt):
            tables[feed] = table
        else:
            log.warning("there is no %s Silver table under %s", feed, lake.silver.path)
    return tables


def build_silver(
    lake: Lake,
    raw_feeds: Mapping[str, DataFrame],
    fmt: str = "parquet",
    sensor_spec: SeriesSpec = SENSOR_SERIES,
) -> dict[str, dict]:
    """Overwrite the Silver table of each given feed, then write and return a report per feed."""

    def build_feed(feed: str) -> dict:
        def write_silver_table() -> StoredTable:
            silver_df = transform_to_silver(feed, raw_feeds[feed], sensor_spec)
            return write_table(
                silver_df, lake.silver / feed, fmt, partition_by=["year"]
            )

        jobs = {"store": write_silver_table, "count": raw_feeds[feed].count}
        table, n_raw = run_concurrently(lake.spark, jobs).values()
        report = {
            "run_at": timestamp(),
            "n_raw": n_raw,
            "n_clean": table.n_rows,
            "pct_kept": round(100 * table.n_rows / n_raw, 1) if n_raw else None,
            "columns": table.rows.columns,
            "output": table.location.path,
        }
        (lake.silver / f"{feed}_report.json").write_json(report)
        return report

    return run_concurrently(
        lake.spark, {feed: partial(build_feed, feed) for feed in raw_feeds}
    )


def _compute_file_stats(
    lake: Lake, splits: DataFrame, feeds: Iterable[str], fmt: str
) -> DataFrame:
    """Compute each file's raw line count and Silver statistics, as ``_FILE_STATS_SCHEMA``."""
    silver_dfs = [
        load_silver(lake, feed, fmt).rows.select(
            text_files.get_split_number(feed).alias("piece_no"), "sensor_frozen", "pm25"
        )
        for feed in feeds
    ]
    partial_aggs = {
        "n_kept": F.count("*"),
        "n_frozen": F.sum("sensor_frozen"),
        "n_pm25": F.count("pm25"),
        "pm25_sum": F.sum("pm25"),
    }
    by_split = reduce(DataFrame.union, silver_dfs).groupBy("piece_no")
    split_stats = by_split.agg(
        *[expr.alias(name) for name, expr in partial_aggs.items()]
    )
    file_aggs = [
        F.when(F.col("accepted"), F.zeroifnull(F.sum(name))).alias(name)
        for name in partial_aggs
    ]
    return (
        text_files.validate_headers(fetch_splits(splits))
        .drop("file_text")
        .join(split_stats, "piece_no", "left")
        .groupBy("uri", "accepted")
        .agg(F.sum("n_raw").alias("n_raw"), *file_aggs)
        .withColumn("pm25_mean", F.try_divide("pm25_sum", "n_pm25"))
        .drop("pm25_sum", "n_pm25")
    )


def build_silver_from_bronze(lake: Lake, fmt: str = "parquet") -> dict[str, dict]:
    """Run ``build_silver`` on all Bronze data and write the ``file_lineage`` table."""
    snapshot = BronzeSnapshot(lake)
    bronze = BronzeFiles(lake)
    reports = build_silver(lake, snapshot.rows, fmt)
    if snapshot.pieces is None:
        file_stats = create_local_df(lake.spark, _FILE_STATS_SCHEMA)
    else:
        file_stats = _compute_file_stats(lake, snapshot.pieces, reports, fmt)
    accepted = F.col("accepted")
    outcome = F.when(accepted, "loaded").when(~accepted, "refused").otherwise("skipped")
    files_with_stats = bronze.located(bronze.manifest()).join(file_stats, "uri", "left")
    metadata_cols = ["file_id", "feed", "site", "file_name", "size_bytes", "md5"]
    lineage = files_with_stats.select(
        *metadata_cols, outcome.alias("outcome"), *file_stats.columns[2:]
    )
    write_table(lineage, lake.silver / "file_lineage")
    return reports


def load_file_lineage(lake: Lake) -> DataFrame:
    """Load each Bronze file's outcome (loaded, refused or skipped) and its Silver statistics."""
    return load_table(lake.silver / "file_lineage").rows


def get_latest_files(
    lake: Lake,
    overrides: Mapping[str, str | None] | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Return the last modified Bronze ``.csv`` file per site and feed, as a ``text_files`` listing.

    A path in ``overrides`` replaces that feed's file for ``site``.
    """
    bronze = BronzeFiles(lake)
    override_paths = {feed: path for feed, path in (overrides or {}).items() if path}
    is_overridden = F.col("feed").isin(list(override_paths)) & (F.col("site") == site)
    listings = [bronze.located(bronze.finished().filter(~is_overridden))]
    listings += [
        text_files.list_files(lake.spark, *source, site)
        for source in override_paths.items()
    ]
    columns = [
        "feed",
        "site",
        "file_id",
        "landed_at",
        "modified_at",
        "uri",
        "size_bytes",
    ]
    files = reduce(DataFrame.union, [listing.select(columns) for listing in listings])
    return first_per_key(
        files, ["site", "feed"], F.desc("modified_at"), F.desc("file_id")
    )


def build_silver_from_files(
    lake: Lake, files: DataFrame, fmt: str = "parquet"
) -> DataFrame:
    """Overwrite both Silver tables from the files listed by ``get_latest_files``.

    Writes and returns a per-file report with acceptance status and retained row counts.
    """
    splits = text_files.plan_file_splits(files)
    raw_feeds = {feed: text_files.read_splits(feed, splits) for feed in FEEDS}
    build_silver(lake, raw_feeds, fmt, _SENSOR_WITHIN_SITE)
    report = files.join(_compute_file_stats(lake, splits, FEEDS, fmt), "uri").select(
        "feed",
        "site",
        "file_id",
        "accepted",
        "n_raw",
        F.col("n_kept").alias("n_clean"),
        F.bround(percent("n_kept", "n_raw"), 1).alias("pct_kept"),
    )
    return write_table(report, lake.silver / "file_report").rows
