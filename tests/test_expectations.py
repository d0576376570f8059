"""Test each data quality rule type at its thresholds and when its metric cannot be computed."""

from __future__ import annotations

import math

import pytest

from airshed.operators.expectations import (
    Expectation,
    evaluate_expectations,
    count_by_severity,
)
from airshed.operators.frames import conform_to_schema
from airshed.plans import quality
from airshed.queries import jobs
from airshed.queries.inputs import load_main_station_hours, load_typed_readings
from airshed.sources.tables import QUALITY_RULES
from tests.helpers import make_df, collect_records

# Case name -> (table, rule kind, settings, expected observed value, expected pass/fail).
CASES = {
    "filled enough": (
        "full",
        "not_null_pct",
        {"column": "gappy", "low": 0.9},
        0.9,
        True,
    ),
    "too many gaps": (
        "full",
        "not_null_pct",
        {"column": "gappy", "low": 0.91},
        0.9,
        False,
    ),
    "filled text": ("full", "not_null_pct", {"column": "a.name", "low": 1}, 1, True),
    "one stray in 100": (
        "full",
        "between",
        {"column": "n", "low": 1, "high": 99},
        0.99,
        True,
    ),
    "two strays in 100": (
        "full",
        "between",
        {"column": "n", "low": 2, "high": 99},
        0.98,
        False,
    ),
    "nulls are no strays": (
        "full",
        "between",
        {"column": "gappy", "low": 1, "high": 1},
        1,
        True,
    ),
    "range of nothing": (
        "full",
        "between",
        {"column": "void", "low": 0, "high": 1},
        None,
        False,
    ),
    "mean on the limit": (
        "full",
        "max_mean",
        {"column": "n", "high": 49.5},
        49.5,
        True,
    ),
    "mean too high": ("full", "max_mean", {"column": "n", "high": 49}, 49.5, False),
    "mean inside": (
        "full",
        "mean_between",
        {"column": "n", "low": 49.5, "high": 50},
        49.5,
        True,
    ),
    "mean too low": (
        "full",
        "mean_between",
        {"column": "n", "low": 50, "high": 60},
        49.5,
        False,
    ),
    "enough rows": ("full", "min_rows", {"low": 100}, 100, True),
    "too few rows": ("full", "min_rows", {"low": 101}, 100, False),
    "unique key": (
        "full",
        "no_duplicates",
        {"keys": ("n", "absent", "a.name")},
        0,
        True,
    ),
    "nulls are equal keys": ("full", "no_duplicates", {"keys": ("gappy",)}, 98, False),
    "no key exists": ("full", "no_duplicates", {"keys": ("absent",)}, None, True),
    "absent range": (
        "full",
        "between",
        {"column": "N", "low": 0, "high": 1},
        None,
        True,
    ),
    "absent ceiling": ("full", "max_mean", {"high": 1}, None, True),
    "absent share": (
        "full",
        "not_null_pct",
        {"column": "absent", "low": 0},
        None,
        False,
    ),
    "absent mean": (
        "full",
        "mean_between",
        {"column": "absent", "low": 0, "high": 1},
        None,
        False,
    ),
    "mean of text": ("full", "max_mean", {"column": "a.name", "high": 1}, None, False),
    "missing limit": ("full", "between", {"column": "absent", "low": 0}, None, False),
    "limit is no number": (
        "full",
        "max_mean",
        {"column": "n", "high": math.nan},
        None,
        False,
    ),
    "unknown kind": ("full", "is_pretty", {}, None, False),
    "unknown feed": ("radar", "min_rows", {"low": 0}, None, False),
    "empty count": ("empty", "min_rows", {"low": 1}, 0, False),
    "empty share": ("empty", "not_null_pct", {"column": "n", "low": 0}, None, False),
    "empty mean": ("empty", "max_mean", {"column": "n", "high": 1}, None, False),
    "empty keys": ("empty", "no_duplicates", {"keys": ("n",)}, 0, True),
}
RULES = {
    name: Expectation(rule_id, feed, kind, critical=rule_id % 2 == 0, **settings)
    for rule_id, (name, (feed, kind, settings, _, _)) in enumerate(CASES.items())
}


@pytest.fixture(scope="module")
def results(spark):
    rows = [(n, 1.0 if n % 10 else None, None, "x") for n in range(100)]
    full_df = make_df(spark, "n int, gappy double, void double, `a.name` string", rows)
    return evaluate_expectations(
        spark, {"full": full_df, "empty": full_df.limit(0)}, list(RULES.values())
    ).cache()


@pytest.mark.parametrize("name", CASES)
def test_rule_evaluation(results, name):
    *_, observed, passed = CASES[name]
    rule = RULES[name]
    (result,) = collect_records(results.where(results["rule_id"] == rule.rule_id))
    assert (result["observed"], result["passed"]) == (observed, passed)
    assert result["severity"] == (
        "ok" if passed else "critical" if rule.critical else "warning"
    )


def test_severity_counts_include_every_rule(results):
    (totals,) = collect_records(count_by_severity(results))
    assert totals["ok"] == sum(passed for *_, passed in CASES.values())
    assert (
        totals["total"]
        == totals["ok"] + totals["warning"] + totals["critical"]
        == len(CASES)
    )


def test_empty_rule_list_returns_no_results(spark):
    assert evaluate_expectations(spark, {}, []).count() == 0


def test_large_rules_table_is_not_truncated(spark):
    rules_df = conform_to_schema(
        spark.range(12_000).toDF("rule_id"), QUALITY_RULES.schema
    )
    assert [rule.rule_id for rule in quality.read_rules(rules_df)] == list(
        range(12_000)
    )


def test_rules_table_metrics_match_pandas(spark, small_data):
    tables = {
        "sensor": load_typed_readings(spark, small_data).toArrow().to_pandas(),
        "station": load_main_station_hours(spark, small_data).toArrow().to_pandas(),
    }

    def compute_expected_metric(rule: dict) -> float:
        table = tables[rule["feed"]]
        kind = rule["rule_kind"]
        if kind == "min_rows":
            return len(table)
        if kind == "no_duplicates":
            return table.duplicated(
                [key for key in rule["key_columns"] if key in table]
            ).sum()
        values = table[rule["checked_column"]]
        if kind == "between":
            return values.dropna().between(rule["low_limit"], rule["high_limit"]).mean()
        return (values.notna() if kind == "not_null_pct" else values).mean()

    rules = collect_records(QUALITY_RULES.read(spark, small_data), "rule_id")
    actual = collect_records(jobs.rule_table_check(spark, small_data), "rule_id")
    evaluated = [
        pair
        for pair in zip(rules, actual, strict=True)
        if pair[1]["observed"] is not None
    ]
    assert len(evaluated) > len(rules) / 2
    for rule, result in evaluated:
        assert result["observed"] == pytest.approx(compute_expected_metric(rule)), rule

    summary = collect_records(jobs.rule_table_summary(spark, small_data))
    assert sum(feed["total"] for feed in summary) == len(rules)
    assert sum(feed["ok"] for feed in summary) == sum(
        result["passed"] for result in actual
    )
