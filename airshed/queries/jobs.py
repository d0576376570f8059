"""Queries that run a batch job on the raw tables and return its persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.cleaning.sensors import READING_COLUMNS
from airshed.cleaning.stations import clean_station_pair
from airshed.feeds import SENSOR, STATION
from airshed.operators.expectations import count_by_severity
from airshed.operators.frames import create_local_df
from airshed.plans import dashboard, gold, medallion, quality, silver, two_sources
from airshed.plans.bronze import BronzeFiles
from airshed.queries.inputs import feed_paths, read_raw_feeds
from airshed.sources.inputs import read_feeds
from airshed.sources.tables import (
    FEED_TABLES,
    LANDED_FILES,
    QUALITY_RULES,
    STATION_SHEETS,
)
from airshed.storage.lake import Lake, HadoopPath
from airshed.storage.tables import StoredTable, write_table

_CLEAN_RUN_SCHEMA = (
    "sensor_raw bigint, sensor_rows bigint, sheet_raw bigint, station_rows bigint, "
    "station_peak_hour int, sensor_peak_hour int, station_low_hour int, sensor_low_hour int, "
    "peak_concordant boolean, low_concordant boolean, station_pm25_mean double, "
    "sensor_aqi_mean double"
)


def _build_and_load_silver(
    spark: SparkSession, data_dir: str, feed: str, written_as: str = "parquet"
) -> StoredTable:
    lake = Lake.scratch(spark)
    silver.build_silver(
        lake, {feed: FEED_TABLES[feed].read(spark, data_dir)}, written_as
    )
    return silver.load_silver(lake, feed)


def _build_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    silver.build_silver(lake, read_raw_feeds(spark, data_dir))
    return lake


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed file into Bronze unchanged and return the manifest with checksums."""
    bronze = BronzeFiles(Lake.scratch(spark))
    bronze.ingest(LANDED_FILES.path(data_dir))
    return bronze.manifest().drop("origin", "bronze_path")


def silver_from_latest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from each site's latest Bronze files and return retained row counts per file."""
    lake = Lake.scratch(spark)
    BronzeFiles(lake).ingest(LANDED_FILES.path(data_dir))
    return silver.build_silver_from_files(lake, silver.get_latest_files(lake))


def silver_sensor_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sensor Silver table: cleaned readings with calendar and history features."""
    return _build_and_load_silver(spark, data_dir, SENSOR).rows


def silver_station_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station Silver table: valid hourly rows with calendar, history and rain features."""
    return _build_and_load_silver(spark, data_dir, STATION).rows


def silver_layer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both Silver tables and return raw and retained row counts per feed."""
    reports = silver.build_silver(Lake.scratch(spark), read_raw_feeds(spark, data_dir))
    records = [{"feed": feed, **report} for feed, report in reports.items()]
    return create_local_df(
        spark, "feed string, n_raw bigint, n_clean bigint, pct_kept double", records
    )


def silver_csv_fallback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sensor Silver as CSV only, then request Parquet and return the typed CSV fallback."""
    table = _build_and_load_silver(spark, data_dir, SENSOR, written_as="csv")
    feature_cols = ["season", "aqi_roll6h", "sensor_frozen"]
    loaded_format = F.lit(table.format).alias("loaded_format")
    return table.rows.select(*READING_COLUMNS, *feature_cols, loaded_format)


def station_pair_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long-format table of both stations with all 16 measures and their features."""
    hourly_df = clean_station_pair(STATION_SHEETS.read(spark, data_dir))
    return write_table(hourly_df, Lake.scratch(spark).silver / "station_pair").rows


def gold_document_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold and return every metric in the published document."""
    lake = _build_lake_with_silver(spark, data_dir)
    gold.build_gold(lake)
    return gold.load_gold_metrics(lake)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and return the results of the 16 built-in data quality expectations."""
    results = quality.validate_silver(_build_lake_with_silver(spark, data_dir)).results
    rule_no = F.col("rule_id").cast("int").alias("rule_no")
    return results.select("feed", rule_no, "observed", "passed", "severity")


def rule_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incoming data against each rule in the manually maintained rules table."""
    rules = QUALITY_RULES.read(spark, data_dir)
    validation = quality.validate_incoming(
        Lake.scratch(spark), read_raw_feeds(spark, data_dir), rules
    )
    return validation.results.drop("checked", "detail")


def rule_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rules table's passes, warnings and critical failures per feed."""
    return count_by_severity(rule_table_check(spark, data_dir), "feed")


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Bronze, Silver, Gold (without a model) and the quality gate; return one row per stage."""
    run = medallion.MedallionRun(
        Lake.scratch(spark), feed_paths(data_dir), boosting=None
    )
    return create_local_df(spark, medallion.STAGE_SCHEMA, run.execute()["stages"])


def delivered_files_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer from all landed files and return each file's checksum and statistics."""
    lake = Lake.scratch(spark)
    landed_path = LANDED_FILES.path(data_dir)
    medallion.MedallionRun(lake, {}, boosting=None, deliveries=landed_path).execute()
    return silver.load_file_lineage(lake)


def cleaning_audit_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and save both feeds; return audit metrics on dropped rows, clipped values and nulls."""
    output_dir = HadoopPath.scratch(spark, "clean")
    report = two_sources.clean_sources(
        output_dir, read_feeds(spark, feed_paths(data_dir))
    )
    return two_sources.get_audit_metrics(output_dir, report)


def two_source_clean_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and save both feeds; return one row with counts and the daily pattern cross-check."""
    raw_feeds = read_feeds(spark, feed_paths(data_dir))
    report = two_sources.clean_sources(HadoopPath.scratch(spark, "clean"), raw_feeds)
    sensor_report = report.get(SENSOR, {})
    station_report = report.get(STATION, {})
    counts = {
        "sensor_raw": sensor_report.get("n_raw"),
        "sensor_rows": sensor_report.get("n_clean"),
        "sheet_raw": station_report.get("n_raw"),
        "station_rows": station_report.get("n_clean"),
    }
    return create_local_df(
        spark, _CLEAN_RUN_SCHEMA, [counts | report.get("cross_check", {})]
    )


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full dashboard from lightly processed inputs and return its section metrics."""
    return dashboard.export_dashboard(
        Lake.scratch(spark), read_feeds(spark, feed_paths(data_dir))
    )
