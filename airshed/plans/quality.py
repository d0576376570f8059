"""Data quality gate for Silver, and validation of incoming data against a rules table."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame

from airshed.analytics.health import MAX_FROZEN_RATIO, MIN_COMPLETENESS_RATIO
from airshed.cleaning.sensors import type_polls
from airshed.cleaning.stations import load_main_station
from airshed.feeds import FEEDS, SENSOR, STATION
from airshed.operators.expectations import (
    RESULT_SCHEMA,
    SEVERITIES,
    Expectation,
    evaluate_expectations,
)
from airshed.operators.frames import create_local_df
from airshed.plans.silver import load_available_silver
from airshed.storage.lake import Lake, HadoopPath, timestamp
from airshed.storage.tables import write_table

# Default expectations for the Silver tables.
DEFAULT_RULES = (
    Expectation(1, STATION, "not_null_pct", "pm25", low=0.9, critical=True),
    Expectation(2, STATION, "between", "pm25", 0, 500, critical=True),
    Expectation(3, STATION, "between", "temp", 5, 45),
    Expectation(4, STATION, "between", "rh", 0, 100),
    Expectation(5, STATION, "between", "no2", 0, 300),
    Expectation(6, STATION, "between", "co", 0, 20),
    Expectation(
        7, STATION, "no_duplicates", keys=("site", "measured_at"), critical=True
    ),
    Expectation(8, STATION, "max_mean", "sensor_frozen", high=0.4),
    Expectation(9, STATION, "mean_between", "pm25", 0, 100, critical=True),
    Expectation(10, STATION, "min_rows", low=1000, critical=True),
    Expectation(
        1, SENSOR, "not_null_pct", "aqi", low=MIN_COMPLETENESS_RATIO, critical=True
    ),
    Expectation(2, SENSOR, "between", "aqi", 0, 500, critical=True),
    Expectation(3, SENSOR, "between", "pm25", 0, 500, critical=True),
    Expectation(
        4,
        SENSOR,
        "no_duplicates",
        keys=("sensor_location", "created_at"),
        critical=True,
    ),
    Expectation(5, SENSOR, "max_mean", "sensor_frozen", high=MAX_FROZEN_RATIO),
    Expectation(6, SENSOR, "min_rows", low=5000, critical=True),
)

# Each rule adds to the query plan, so large rule sets are evaluated in batches.
RULES_PER_BATCH = 200

_LIGHT_LOADERS = {SENSOR: type_polls, STATION: load_main_station}


@dataclass(frozen=True)
class ValidationResult:
    """The persisted rule results and the report of a validation run."""

    results: DataFrame
    report: dict

    @property
    def passed(self) -> bool:
        """True if no critical rule failed. Warnings are ignored."""
        return self.report["passed"]

    def rules_passed(self, feed: str) -> int:
        """Return the number of rules that passed for ``feed``."""
        return sum(
            result["passed"]
            for result in self.report["results"]
            if result["feed"] == feed
        )


def _validate_tables(
    tables: Mapping[str, DataFrame], rules: Iterable[Expectation], output: HadoopPath
) -> ValidationResult:
    results, rule_iter = [], iter(rules)
    while batch := list(islice(rule_iter, RULES_PER_BATCH)):
        results += [
            row.asDict()
            for row in evaluate_expectations(output.spark, tables, batch).collect()
        ]
    results_df = write_table(
        create_local_df(output.spark, RESULT_SCHEMA, results), output
    ).rows
    severity_counts = {
        severity: sum(result["severity"] == severity for result in results)
        for severity in SEVERITIES
    }
    report = {
        "run_at": timestamp(),
        "passed": severity_counts["critical"] == 0,
        "totals": {"total": len(results), **severity_counts},
        "results": sorted(
            results, key=lambda result: (result["feed"], result["rule_id"])
        ),
    }
    output.with_suffix("_report.json").write_json(report)
    return ValidationResult(results_df, report)


def validate_silver(
    lake: Lake, fmt: str = "parquet", feeds: Collection[str] = FEEDS
) -> ValidationResult:
    """Validate the Silver tables of ``feeds`` against the default rules; a missing table fails."""
    rules = [rule for rule in DEFAULT_RULES if rule.feed in feeds]
    tables = {
        feed: table.rows for feed, table in load_available_silver(lake, fmt).items()
    }
    return _validate_tables(tables, rules, lake.quality / "gate")


def read_rules(rules_df: DataFrame) -> Iterator[Expectation]:
    """Parse expectations from a DataFrame with the ``QUALITY_RULES`` schema."""
    return (
        Expectation(
            rule_id=row["rule_id"],
            feed=row["feed"],
            kind=row["rule_kind"],
            column=row["checked_column"],
            low=row["low_limit"],
            high=row["high_limit"],
            keys=tuple(name for name in row["key_columns"] or () if name is not None),
            critical=row["is_critical"],
        )
        for row in rules_df.toLocalIterator()
    )


def validate_incoming(
    lake: Lake, raw_by_feed: Mapping[str, DataFrame], rules_df: DataFrame
) -> ValidationResult:
    """Validate the raw feeds against a rules table after minimal preprocessing."""
    tables = {
        feed: _LIGHT_LOADERS[feed](raw_df) for feed, raw_df in raw_by_feed.items()
    }
    return _validate_tables(tables, read_rules(rules_df), lake.quality / "incoming")
