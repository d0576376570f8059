"""Compare the skew-resistant operators with naive single-task reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from airshed.functions.calendar import elapsed_micros
from airshed.functions.rolling import is_frozen, trend_columns
from airshed.operators import distribution, frames, joins, ranking, series
from tests.helpers import assert_same_table, at, column, make_df, collect_records

SCHEMA = "id bigint, key string, time timestamp_ntz, value double"
SPANS = [timedelta(minutes=1), timedelta(hours=1), timedelta(days=100)]


def make_readings_df(spark: SparkSession, with_copies: bool = False) -> DataFrame:
    """Build one long, two short and one single-row series with bursts, gaps, runs and nulls."""
    rng = random.Random(3)
    steps = [1] * 12 + [7, 60, 5000] + [0] * (6 if with_copies else 0)
    rows = []
    for key, length in [("busy", 900), ("quiet", 40), (None, 15), ("once", 1)]:
        minute, value = 0, 1.0
        for position in range(length):
            minute += 0 if with_copies and 300 < position < 600 else rng.choice(steps)
            value = value if rng.random() < 0.8 else rng.choice([None, 1.0, 2.0, 7.5])
            rows.append((key, at(minutes=minute), value))
    ids = [
        low_bits + (low_bits % 3 << 40)
        for low_bits in rng.sample(range(20_000_000), len(rows))
    ]
    return make_df(
        spark, SCHEMA, sorted((row_id, *row) for row_id, row in zip(ids, rows))
    )


def history(window: WindowSpec) -> dict[str, Column]:
    return {
        **trend_columns("value", window, (3, 6)),
        "frozen": is_frozen("value", window),
    }


class TestSeries:
    @pytest.mark.parametrize("span", SPANS, ids=str)
    @pytest.mark.parametrize("arrival", [None, "id"])
    def test_lookback_columns_match_naive_window(self, spark, span, arrival):
        df = make_readings_df(spark, with_copies=arrival is not None)
        actual_df = series.with_lookback_columns(
            df, series.SeriesSpec(("key",), "time", span), 5, history, arrival
        )
        naive_window = Window.partitionBy("key").orderBy("time", "id")
        assert_same_table(actual_df, df.withColumns(history(naive_window)))

    @pytest.mark.parametrize("span", SPANS, ids=str)
    def test_lagged_aggregates_match_naive_window(self, spark, span):
        self.assert_totals_equal_the_plain_window(make_readings_df(spark), span)

    def test_lagged_aggregates_are_exact_during_and_after_burst(self, spark):
        seconds = (
            "IF(id < 40000, 80000 + id div 2 + id % 2 / 2, (id - 40000) * 97 + 0.25)"
        )
        df = spark.range(42_000).selectExpr(
            "'only' AS key",
            f"TIMESTAMP_NTZ '2024-01-01 00:00:00' + {seconds} * INTERVAL '1' SECOND AS time",
            "NULLIF(id % 7, 0) * id AS value",
        )
        assert series.SeriesSpec(("key",), "time").measured_on(df).bursts
        self.assert_totals_equal_the_plain_window(df, timedelta(days=1))

    @staticmethod
    def assert_totals_equal_the_plain_window(df, span):
        aggregates = {
            "so_far": series.LaggedAggregate(F.sum, F.col("value")),
            "an_hour_ago": series.LaggedAggregate(
                F.sum, F.col("value"), timedelta(hours=1)
            ),
            "old_record": series.LaggedAggregate(
                F.max, F.col("value"), timedelta(hours=5)
            ),
        }
        naive_window = Window.partitionBy("key").orderBy(elapsed_micros("time"))
        expected = {
            name: agg_func(value).over(
                naive_window.rangeBetween(
                    Window.unboundedPreceding, -lag // series.MICROSECOND
                )
            )
            for name, (agg_func, value, lag) in aggregates.items()
        }
        actual_df = series.with_lagged_aggregates(
            df, series.SeriesSpec(("key",), "time", span), aggregates
        )
        assert_same_table(actual_df, df.withColumns(expected))

    @pytest.mark.parametrize("span", SPANS, ids=str)
    def test_constant_runs_are_merged_across_blocks(self, spark, span):
        df = make_readings_df(spark)
        sorted_rows = collect_records(df, "key", "time")
        expected = []
        for (key, value), run in itertools.groupby(
            sorted_rows, lambda r: (r["key"], r["value"])
        ):
            times = [row["time"] for row in run]
            if value is not None and len(times) >= 6:
                expected.append((key, times[0], times[-1], len(times), value))
        actual_df = series.find_constant_runs(
            df, series.SeriesSpec(("key",), "time", span), "value", 6
        )
        assert expected
        assert Counter(map(tuple, actual_df.collect())) == Counter(expected)

    @pytest.mark.parametrize("span", SPANS, ids=str)
    def test_in_order_filter_drops_duplicates_and_late_rows(self, spark, span):
        delay = F.when(F.col("id") % 4 == 0, F.col("id") % 20_000_000 * 1000).otherwise(
            0
        )
        arrival_window = Window.orderBy(elapsed_micros("time") + delay, "id")
        df = make_readings_df(spark, with_copies=True).dropna(subset="key")
        df = df.withColumn("id", F.row_number().over(arrival_window))
        max_time_by_key, expected = {}, []
        for row in collect_records(df, "id"):
            if (
                row["key"] not in max_time_by_key
                or row["time"] > max_time_by_key[row["key"]]
            ):
                max_time_by_key[row["key"]] = row["time"]
                expected.append(row)
        actual_df = series.filter_in_order_rows(
            df, series.SeriesSpec(("key",), "time", span), "id"
        )
        assert collect_records(actual_df, "id") == expected

    def test_burst_is_split_by_row_count_and_matches_naive_window(self, spark):
        df = spark.range(60_000).selectExpr(
            "if(id % 50 = 0, 'quiet', NULL) AS key",
            "TIMESTAMP_NTZ '2024-01-01 23:59:10' + id * INTERVAL '0.001' SECOND AS time",
            "double(id div 7 % 3) AS value",
        )
        daily_spec = series.SeriesSpec(("key",), "time").measured_on(df)
        block_counts = daily_spec.with_blocks(df).groupBy("key", "_block").count()
        assert (
            len(daily_spec.bursts) == 1
            and max(column(block_counts, "count")) < 60_000 / 4
        )
        naive_window = Window.partitionBy("key").orderBy("time")
        assert_same_table(
            series.with_lookback_columns(df, daily_spec, 5, history),
            df.withColumns(history(naive_window)),
        )

    @pytest.mark.parametrize("span", SPANS, ids=str)
    def test_interpolation_matches_numpy(self, spark, span):
        df = (
            make_readings_df(spark)
            .filter("key = 'busy'")
            .union(make_df(spark, SCHEMA, [(0, "x", at(), None)]))
        )
        filled_df = series.interpolate(
            df, series.SeriesSpec(("key",), "time", span), ["value"], "filled"
        )
        *input_rows, _ = collect_records(df, "key", "time")
        *output_rows, isolated_row = collect_records(filled_df, "key", "time")
        minutes = np.array(
            [(row["time"] - at()) / timedelta(minutes=1) for row in input_rows]
        )
        values, actual = (
            np.array([row["value"] for row in rows], float)
            for rows in (input_rows, output_rows)
        )
        is_observed = ~np.isnan(values)
        expected = np.interp(
            minutes, minutes[is_observed], values[is_observed], np.nan, np.nan
        )
        assert actual == pytest.approx(expected, nan_ok=True)
        assert [bool(row["filled"]) for row in output_rows] == list(
            ~is_observed & ~np.isnan(expected)
        )
        assert (isolated_row["value"], isolated_row["filled"]) == (None, [])


class TestDistribution:
    def test_summary_statistics_match_numpy(self, spark):
        rng = np.random.default_rng(5)
        groups = {
            "all distinct": rng.normal(0, 300, 3000),
            "one narrow band": 1e6 + rng.random(500),
            "mostly one value": np.append(np.full(900, 0.1), [0, 7]),
            "two": np.array([1.0, 10.0]),
        }
        values = [
            (key, value) for key, group in groups.items() for value in [*group, None]
        ]
        counts = distribution.value_counts(
            make_df(spark, "k string, v double", values), ["k"], "v"
        )
        summaries = collect_records(
            distribution.summarize_value_counts(counts, ["k"], distribution.QUARTILES)
        )
        assert len(summaries) == len(groups)
        for summary in summaries:
            group = groups[summary.pop("k")]
            stats = [group.mean(), group.std(ddof=1), group.min(), group.max()]
            quartiles = np.quantile(group, [0.25, 0.5, 0.75])
            expected = [len(group) + 1, len(group), *stats, *quartiles]
            assert list(summary.values()) == pytest.approx(expected, rel=1e-9)

    def test_summarizes_null_single_value_and_constant_groups(self, spark):
        values = [("none", None), ("one", 3.0), *[("same", 0.1)] * 7]
        counts = distribution.value_counts(
            make_df(spark, "k string, v double", values), ["k"], "v"
        )
        summaries = collect_records(
            distribution.summarize_value_counts(counts, ["k"], {"median": 0.5}), "k"
        )
        actual = [(row["n_values"], row["median"], row["std"]) for row in summaries]
        assert actual == [(0, None, None), (1, 3.0, None), (7, 0.1, 0.0)]


class TestRanking:
    def test_first_per_key_is_independent_of_row_order_and_partitioning(self, spark):
        df = make_readings_df(spark, with_copies=True)
        min_ids = {
            (row["time"], row["key"]): row["id"]
            for row in reversed(collect_records(df, "id"))
        }
        for input_df in (df.orderBy(F.desc("id")), df.repartition(5)):
            deduplicated_df = ranking.first_per_key(input_df, ["time", "key"], "id")
            assert column(deduplicated_df, "id", "id") == sorted(min_ids.values())

    def test_sample_depends_on_seed_but_not_partitioning(self, spark):
        def sample_ids(partitions: int, seed: int) -> list[int]:
            df = spark.range(0, 5000, numPartitions=partitions)
            return column(
                ranking.sample_fixed_size(df, 400, "id", seed=seed), "id", "id"
            )

        sample = sample_ids(1, seed=42)
        assert len(set(sample)) == 400
        assert np.median(sample) == pytest.approx(2500, abs=400)
        assert sample_ids(300, seed=42) == sample
        assert sample_ids(1, seed=43) != sample

    def test_stratum_smaller_than_sample_size_keeps_all_rows(self, spark):
        sample = ranking.sample_fixed_size(make_readings_df(spark), 20, "id", ["key"])
        assert Counter(column(sample, "key")) == {
            "busy": 20,
            "quiet": 20,
            None: 15,
            "once": 1,
        }


class TestJoins:
    @pytest.mark.parametrize("how", ["inner", "left"])
    def test_salted_join_matches_unsalted_join(self, spark, how):
        df = make_readings_df(spark)
        summary_df = make_df(
            spark, "key string, n int", [("busy", 1), ("busy", 2), (None, 3), ("x", 4)]
        )
        actual_df = joins.salted_join(df, summary_df, ["key"], spread_by="id", how=how)
        assert_same_table(actual_df, df.join(summary_df, "key", how))

    def test_duplicates_reference_first_occurrence_id(self, spark):
        df = make_readings_df(spark, with_copies=True)
        first_id = F.min("id").over(Window.partitionBy("key", "time"))
        is_duplicate = F.col("key").isNotNull() & (first_id < F.col("id"))
        actual_df = joins.with_first_occurrence_id(df, ["time", "key"], "id", "first")
        assert_same_table(
            actual_df, df.withColumn("first", F.when(is_duplicate, first_id))
        )

    def test_series_mean_spans_all_blocks(self, spark):
        df = make_readings_df(spark).dropna(subset="key")
        actual_df = joins.with_series_mean(
            df, series.SeriesSpec(("key",), "time"), "value", "mean"
        )
        expected_mean = F.avg("value").over(Window.partitionBy("key"))
        assert_same_table(actual_df, df.withColumn("mean", expected_mean))


class TestFrames:
    def test_densify_axis_fills_missing_rows_and_preserves_nulls(self, spark):
        sparse_df = make_df(
            spark, "key string, hour int, mean double", [("a", 0, 1.5), ("a", 2, None)]
        )
        dense_df = frames.densify_axis(
            sparse_df, ["key"], "hour", range(4), {"mean": 0.0}
        )
        assert column(dense_df, "mean", "hour") == [1.5, 0.0, None, 0.0]

    def test_require_columns_reports_missing_columns(self, spark):
        with pytest.raises(frames.MissingColumnsError, match="ID, aqi"):
            frames.require_columns(spark.range(1), ["id", "ID", "aqi"])

    def test_conform_to_schema_casts_adds_and_drops_columns(self, spark):
        df = make_df(spark, "extra int, n string", [(1, "7"), (2, "seven")])
        actual = collect_records(
            frames.conform_to_schema(df, frames.as_schema("n int, note string")), "n"
        )
        assert actual == [{"n": 7, "note": None}, {"n": None, "note": None}]

    def test_repartitions_only_when_input_has_too_few_partitions(self, spark):
        cores = spark.sparkContext.defaultParallelism
        df = spark.range(0, 100, numPartitions=cores + 1)
        assert frames.repartition_for_parallelism(df, "id") is df
        assert (
            frames.repartition_for_parallelism(
                df.coalesce(1), "id"
            ).rdd.getNumPartitions()
            == cores
        )


def test_prefix_sum_spans_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    actual_df = ranking.with_exclusive_prefix_sum(
        session.range(100), [F.desc("id")], F.col("id"), "before"
    )
    assert column(actual_df, "before", "id") == [
        sum(range(n + 1, 100)) for n in range(100)
    ]
