"""Declarative data-quality expectations, checked in one aggregation per table.

Every rule compares one observed metric with an accepted range. A rule whose metric cannot be
computed is resolved from the schema alone, so a misconfigured rule never blocks the others.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from airshed.functions import quoted
from airshed.functions.numeric import holds
from airshed.operators.frames import create_local_df

RESULT_SCHEMA = (
    "rule_id bigint, feed string, rule_kind string, checked string, observed double, "
    "passed boolean, severity string, detail string"
)

SEVERITIES = ("ok", "warning", "critical")

# Minimum fraction of values that must be in range for a ``between`` rule to pass.
MIN_SHARE_IN_RANGE = 0.99

_REQUIRED_LIMITS = {
    "not_null_pct": ("low",),
    "between": ("low", "high"),
    "no_duplicates": (),
    "max_mean": ("high",),
    "mean_between": ("low", "high"),
    "min_rows": ("low",),
}
_OPTIONAL_COLUMN_RULE_KINDS = ("between", "max_mean")


@dataclass(frozen=True)
class Expectation:
    """A data-quality rule for a feed's table. Bounds are inclusive.

    ``not_null_pct``   the non-null fraction of ``column`` is at least ``low``
    ``between``        at least 99% of its non-null values are between ``low`` and ``high``
    ``max_mean``       its mean is at most ``high``
    ``mean_between``   its mean is between ``low`` and ``high``
    ``min_rows``       the table has at least ``low`` rows
    ``no_duplicates``  rows are unique on the ``keys`` present in the table; nulls compare equal
    """

    rule_id: int
    feed: str
    kind: str
    column: str | None = None
    low: float | None = None
    high: float | None = None
    keys: tuple[str, ...] = ()
    critical: bool = False


def evaluate_expectations(
    spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Expectation]
) -> DataFrame:
    """Return one ``RESULT_SCHEMA`` row per rule, with severity ``ok``, ``warning`` or ``critical``.

    Each table is scanned once for all its rules, and once more per distinct set of uniqueness keys.
    """
    precheck_results = []
    results_by_scan = defaultdict(list)
    for rule in rules:
        table_df = tables.get(rule.feed)
        if outcome := _precheck_rule(rule, table_df):
            passed, reason = outcome
            precheck_results.append(
                _build_result_struct(rule, F.lit(None), F.lit(passed), reason)
            )
        else:
            observed, low, high = _build_rule_metric(rule)
            passed = holds(observed.between(low, high))
            result = _build_result_struct(
                rule, observed, passed, f"expected from {low:g} to {high:g}"
            )
            results_by_scan[rule.feed, _duplicate_keys(rule, table_df)].append(result)

    result_dfs = (
        [spark.range(1).select(F.inline(F.array(*precheck_results)))]
        if precheck_results
        else []
    )
    for (feed, keys), results in results_by_scan.items():
        df = tables[feed]
        if keys:
            df = df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("_copies"))
        result_dfs.append(
            df.agg(F.array(*results).alias("results")).select(F.inline("results"))
        )
    return reduce(
        DataFrame.unionByName, result_dfs, create_local_df(spark, RESULT_SCHEMA)
    )


def count_by_severity(results_df: DataFrame, *keys: str) -> DataFrame:
    """Count results per group, in ``total`` and by severity."""
    severity_counts = [
        F.count_if(F.col("severity") == name).alias(name) for name in SEVERITIES
    ]
    return results_df.groupBy(*keys).agg(F.count("*").alias("total"), *severity_counts)


def _duplicate_keys(rule: Expectation, df: DataFrame) -> tuple[str, ...]:
    rule_keys = rule.keys if rule.kind == "no_duplicates" else ()
    return tuple(name for name in df.columns if name in rule_keys)


def _precheck_rule(rule: Expectation, df: DataFrame | None) -> tuple[bool, str] | None:
    """Return ``(passed, reason)`` if the rule's metric cannot be computed, otherwise None."""
    if df is None:
        return False, "no table for this feed"
    if rule.kind not in _REQUIRED_LIMITS:
        return False, "unknown kind of rule"
    limits = [getattr(rule, name) for name in _REQUIRED_LIMITS[rule.kind]]
    if any(limit is None or math.isnan(limit) for limit in limits):
        return False, "a limit is missing"
    if rule.kind == "min_rows":
        return None
    if rule.kind == "no_duplicates":
        return None if _duplicate_keys(rule, df) else (True, "no key column exists")
    if rule.column not in df.columns:
        return rule.kind in _OPTIONAL_COLUMN_RULE_KINDS, "the column is absent"
    is_numeric = isinstance(df.schema[rule.column].dataType, NumericType)
    if rule.kind != "not_null_pct" and not is_numeric:
        return False, "the column is not numeric"
    return None


def _build_rule_metric(rule: Expectation) -> tuple[Column, float, float]:
    """Return a rule's aggregate expression and the lower and upper bounds for passing."""
    if rule.kind == "min_rows":
        return F.count("*"), rule.low, math.inf
    if rule.kind == "no_duplicates":
        return F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)), 0, 0
    value = F.col(quoted(rule.column))
    if rule.kind == "not_null_pct":
        return F.try_divide(F.count(value), F.count("*")), rule.low, 1
    if rule.kind == "between":
        n_in_range = F.count_if(value.between(rule.low, rule.high))
        return F.try_divide(n_in_range, F.count(value)), MIN_SHARE_IN_RANGE, 1
    return (
        F.avg(value),
        rule.low if rule.kind == "mean_between" else -math.inf,
        rule.high,
    )


def _build_result_struct(
    rule: Expectation, observed: Column, passed: Column, detail: str
) -> Column:
    failure_severity = "critical" if rule.critical else "warning"
    return F.struct(
        F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
        F.lit(rule.feed).alias("feed"),
        F.lit(rule.kind).alias("rule_kind"),
        F.lit(rule.column or ", ".join(rule.keys) or None)
        .cast("string")
        .alias("checked"),
        observed.cast("double").alias("observed"),
        passed.alias("passed"),
        F.when(passed, "ok").otherwise(failure_severity).alias("severity"),
        F.lit(detail).alias("detail"),
    )
