"""Command-line interface with one subcommand per job. The exit status is 1 if the job fails."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airshed.feeds import FEEDS, SENSOR, STATION
from airshed.model.boosting import DEFAULT_BOOSTING_CONFIG, BoostingConfig
from airshed.model.registry import ModelRegistry, NoModelError
from airshed.model.scenarios import score_requests
from airshed.operators.frames import MissingColumnsError
from airshed.plans import dashboard, gold, quality, silver, training, two_sources
from airshed.plans.bronze import BronzeFiles
from airshed.plans.incremental import SensorSilver, StationDailyRollup
from airshed.plans.medallion import MedallionRun
from airshed.queries import catalogue
from airshed.session import build_session
from airshed.sources.inputs import DEFAULT_SITE, read_feeds
from airshed.sources.tables import QUALITY_RULES, RIDE_SCENARIOS
from airshed.storage.lake import Lake, HadoopPath, whole_job
from airshed.storage.tables import FORMATS, MissingTableError
from airshed.streaming.job import StreamJob
from airshed.streaming.landing import (
    BronzeLanding,
    ValidatedReadings,
    DeduplicatedReadings,
)
from airshed.streaming.rollups import HourlyMeans, SmokeAlerts
from airshed.streaming.sensors import CurrentConditions, StuckSensorAlerts

log = logging.getLogger("airshed")

STREAMS: dict[str, Callable[[Lake], StreamJob]] = {
    "sensor_landing": lambda lake: BronzeLanding(lake, SENSOR),
    "station_landing": lambda lake: BronzeLanding(lake, STATION),
    "screened_readings": ValidatedReadings,
    "unique_readings": DeduplicatedReadings,
    "hourly_means": HourlyMeans,
    "current_conditions": CurrentConditions,
    "frozen_alerts": StuckSensorAlerts,
    "smoke_alerts": SmokeAlerts,
}

_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--out": {"required": True, "help": "where to write the result"},
    "--sensor": {"help": "raw sensor polls: Parquet, or CSV exports named *.csv"},
    "--station": {"help": "raw station sheets: Parquet, or text exports named *.csv"},
    "--site": {"default": DEFAULT_SITE, "help": "the site of inputs that name none"},
    "--fmt": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the stored tables",
    },
    "--skip-model": {"action": "store_true", "help": "do not train the model"},
    "--trees": {
        "type": int,
        "default": DEFAULT_BOOSTING_CONFIG.trees,
        "help": "size of the model",
    },
    "--leak-free": {
        "action": "store_true",
        "help": "learn from the past, judge on later hours",
    },
    "--deliveries": {"help": "Parquet table of delivered files"},
}


def _get_feed_paths(args: Namespace) -> dict[str, str | None]:
    return {feed: getattr(args, feed) for feed in FEEDS}


def _build_boosting_config(args: Namespace) -> BoostingConfig | None:
    return (
        None
        if args.skip_model
        else BoostingConfig(trees=args.trees, leak_free=args.leak_free)
    )


def _save(df: DataFrame, path: str) -> dict:
    """Write a DataFrame as Parquet. Fail if the path exists, so user data is never overwritten."""
    if HadoopPath(df.sparkSession, path).exists():
        raise FileExistsError(f"{path} exists already")
    df.write.parquet(path)
    return {"output": path}


def _bronze(spark: SparkSession, args: Namespace) -> dict:
    """Ingest delivered files into Bronze unchanged, with a checksum manifest."""
    return BronzeFiles(Lake(spark, args.lake)).ingest(
        args.deliveries, _get_feed_paths(args), args.site
    )


def _silver(spark: SparkSession, args: Namespace) -> dict:
    """Build the Silver tables from the full raw feeds."""
    raw_feeds = read_feeds(spark, _get_feed_paths(args), args.site)
    return silver.build_silver(Lake(spark, args.lake), raw_feeds, args.fmt)


def _silver_latest(spark: SparkSession, args: Namespace) -> dict:
    """Build the Silver tables from each site's latest Bronze files, or from the given files."""
    lake = Lake(spark, args.lake)
    files = silver.get_latest_files(lake, _get_feed_paths(args), args.site)
    file_stats = silver.build_silver_from_files(lake, files, args.fmt)
    return {
        "files": file_stats.count(),
        "accepted": file_stats.filter("accepted").count(),
    }


def _gold(spark: SparkSession, args: Namespace) -> dict:
    """Aggregate Silver, train the model and publish the dashboard document."""
    return gold.build_gold(
        Lake(spark, args.lake), args.fmt, _build_boosting_config(args)
    )


def _quality(spark: SparkSession, args: Namespace) -> dict:
    """Validate Silver against the built-in expectations; fail on a critical violation."""
    return quality.validate_silver(Lake(spark, args.lake), args.fmt).report


def _rules(spark: SparkSession, args: Namespace) -> dict:
    """Validate raw feeds against a table of expectations; fail on a critical violation."""
    raw_feeds = read_feeds(spark, _get_feed_paths(args), args.site)
    rules = spark.read.schema(QUALITY_RULES.schema).parquet(args.rules)
    return quality.validate_incoming(Lake(spark, args.lake), raw_feeds, rules).report


def _run(spark: SparkSession, args: Namespace) -> dict:
    """Ingest any given inputs, build Silver and Gold from all of Bronze, and run quality checks."""
    options = (
        args.fmt,
        _build_boosting_config(args),
        args.keep_going,
        args.site,
        args.deliveries,
    )
    return MedallionRun(
        Lake(spark, args.lake), _get_feed_paths(args), *options
    ).execute()


def _clean(spark: SparkSession, args: Namespace) -> dict:
    """Clean and save both feeds without a lake, and cross-check their hour-of-day profiles."""
    raw_feeds = read_feeds(spark, _get_feed_paths(args), args.site)
    output_path = HadoopPath(spark, args.out)
    return two_sources.clean_sources(
        output_path, raw_feeds, args.fmt, not args.skip_cross_check
    )


def _export(spark: SparkSession, args: Namespace) -> dict:
    """Export all dashboard metrics directly from the raw feeds as one JSON document."""
    raw_feeds = read_feeds(spark, _get_feed_paths(args), args.site)
    metrics = dashboard.export_dashboard(
        Lake(spark, args.lake), raw_feeds, _build_boosting_config(args)
    )
    return {"figures": metrics.count()}


def _score(spark: SparkSession, args: Namespace) -> dict:
    """Score what-if requests with the latest model saved in the lake."""
    requests = spark.read.schema(RIDE_SCENARIOS.schema).parquet(args.requests)
    scored = score_requests(
        requests, ModelRegistry(Lake(spark, args.lake)).load_latest()
    )
    return _save(scored, args.out)


def _backtest(spark: SparkSession, args: Namespace) -> dict:
    """Backtest monthly retraining on the station Silver table."""
    lake = Lake(spark, args.lake)
    monthly_results = training.run_backtest(
        lake, silver.load_silver(lake, STATION, args.fmt).rows
    )
    return {"months": [row.asDict() for row in sorted(monthly_results.collect())]}


def _catch_up(spark: SparkSession, args: Namespace) -> dict:
    """Merge data that arrived since the last run into sensor Silver and the station daily rollup."""
    lake = Lake(spark, args.lake)
    table_classes = {SENSOR: SensorSilver, STATION: StationDailyRollup}
    raw_feeds = read_feeds(spark, _get_feed_paths(args), args.site)
    return {
        feed: table_classes[feed](lake).catch_up(df, args.increments)
        for feed, df in raw_feeds.items()
    }


def _stream(spark: SparkSession, args: Namespace) -> dict:
    """Stream raw Parquet files from a directory, resuming from the job's last checkpoint."""
    job = STREAMS[args.job](Lake(spark, args.lake))
    job.start(args.source, args.every, args.files_per_batch).awaitTermination()
    return {"stored_rows": job.read().count()}


def _query(spark: SparkSession, args: Namespace) -> dict:
    """Run a named query over a directory of raw tables and save the result."""
    return _save(catalogue()[args.name](spark, args.data), args.out)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="airshed", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    input_options = ("--sensor", "--station", "--site")
    model_options = ("--skip-model", "--trees", "--leak-free")

    run_parser = add_command(
        "run", _run, "--lake", *input_options, "--deliveries", "--fmt", *model_options
    )
    run_parser.add_argument(
        "--keep-going", action="store_true", help="go on after a failed stage"
    )
    add_command("bronze", _bronze, "--lake", *input_options, "--deliveries")
    add_command("silver", _silver, "--lake", *input_options, "--fmt")
    add_command("silver-latest", _silver_latest, "--lake", *input_options, "--fmt")
    add_command("gold", _gold, "--lake", "--fmt", *model_options)
    add_command("quality", _quality, "--lake", "--fmt")
    rules_parser = add_command("rules", _rules, "--lake", *input_options)
    rules_parser.add_argument(
        "--rules", required=True, help="Parquet table of expectations"
    )
    clean_parser = add_command("clean", _clean, "--out", *input_options, "--fmt")
    clean_parser.add_argument(
        "--skip-cross-check", action="store_true", help="do not compare the feeds"
    )
    add_command("export", _export, "--lake", *input_options, *model_options)
    score_parser = add_command("score", _score, "--lake", "--out")
    score_parser.add_argument(
        "--requests", required=True, help="Parquet table of what-if requests"
    )
    add_command("backtest", _backtest, "--lake", "--fmt")
    catch_up_parser = add_command("catch-up", _catch_up, "--lake", *input_options)
    catch_up_parser.add_argument(
        "--increments", type=int, default=1, help="steps to cut the backlog into"
    )
    stream_parser = add_command("stream", _stream, "--lake")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--source", required=True, help="folder that raw Parquet files arrive in"
    )
    stream_parser.add_argument(
        "--every", help="interval such as '5 minutes'; else stop when caught up"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    query_parser = add_command("query", _query, "--out")
    query_parser.add_argument(
        "name", choices=catalogue(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument("--data", required=True, help="folder of raw tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its report as JSON and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(args.master)
    try:
        with whole_job(spark):
            report = args.run(spark, args)
    except (
        FileExistsError,
        MissingColumnsError,
        MissingTableError,
        NoModelError,
    ) as exc:
        log.error("%s", exc)
        return 1
    print(json.dumps(report, ensure_ascii=False, indent=2, default=str))
    return 0 if report.get("passed", True) else 1
