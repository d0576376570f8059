"""Unit tests for column expressions, using synthetic data."""

from __future__ import annotations

import itertools
import math
import re
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from airshed.functions import calendar, numeric, parsing, riding, statistics
from tests.helpers import column, make_df, collect_records


def apply(spark: SparkSession, expression: Column, kind: str, values: list) -> list:
    """Evaluate ``expression`` on a column ``v`` of ``values``, preserving input order."""
    df = make_df(spark, f"n int, v {kind}", enumerate(values))
    return column(df.withColumn("result", expression), "result", "n")


def parse_finite_float(text: str) -> float | None:
    is_decimal = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


class TestParsing:
    def test_parse_number_matches_decimal_grammar(self, spark):
        symbols = "01.+-e dxp\t,/"
        texts = [
            "".join(chars)
            for n in range(5)
            for chars in itertools.product(symbols, repeat=n)
        ]
        texts += [
            "0x1p3",
            "-0X1.8P1",
            "NaN",
            "inf",
            "-Infinity",
            "1e999",
            "1F",
            "٣",
            "1\u00a0",
        ]
        actual = apply(spark, parsing.parse_number("v"), "string", texts)
        assert dict(zip(texts, actual)) == {
            text: parse_finite_float(text) for text in texts
        }

    @settings(max_examples=10, deadline=None, database=None)
    @given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30))
    def test_parse_number_round_trips_finite_floats(self, spark, numbers):
        texts = [repr(number) for number in numbers]
        assert apply(spark, parsing.parse_number("v"), "string", texts) == numbers

    def test_supports_dots_and_backticks_in_column_names(self, spark):
        df = make_df(spark, "v string", [("2",)]).toDF("PM2.5 `a`")
        assert df.select(parsing.parse_number("PM2.5 `a`")).first()[0] == 2

    def test_strip_unit_removes_all_occurrences(self, spark):
        texts = ["25.0°C", "°C3°C", "21", "21°c", "", None]
        expected = ["25.0", "3", "21", "21°c", "", None]
        assert apply(spark, parsing.strip_unit("v", "°C"), "string", texts) == expected

    def test_parses_valid_timestamps(self, spark):
        cases = {
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
            "2024-01-01 00:00:00.5": datetime(2024, 1, 1, microsecond=500_000),
            "2024-01-01 00:00:00.000001": datetime(2024, 1, 1, microsecond=1),
        }
        assert apply(
            spark, parsing.parse_timestamp("v"), "string", list(cases)
        ) == list(cases.values())

    def test_invalid_timestamps_parse_to_null(self, spark):
        suffixes = [
            "",
            " 10:00",
            " 24:00:00",
            " 10:00:60",
            " 10:00:00Z",
            " 10:00:00\n",
            " 1:00:00",
        ]
        texts = [
            None,
            "",
            "now",
            "2023-02-29 10:00:00",
            *[f"2024-01-01{end}" for end in suffixes],
        ]
        assert set(apply(spark, parsing.parse_timestamp("v"), "string", texts)) == {
            None
        }


class TestNumeric:
    VALUES = [None, -1.0, 0.0, 5.0, 10.0, 11.0]

    def test_clip_preserves_null(self, spark):
        clipped = apply(spark, numeric.clip("v", (0, 10)), "double", self.VALUES)
        assert clipped == [None, 0, 0, 5, 10, 10]

    def test_null_if_out_of_range_keeps_bounds_and_nulls_nan(self, spark):
        actual = apply(
            spark,
            numeric.null_if_out_of_range("v", (0, 10)),
            "double",
            [*self.VALUES, math.nan],
        )
        assert actual == [None, None, 0, 5, 10, None, None]

    def test_null_if_not_finite(self, spark):
        values = [math.nan, math.inf, -math.inf, None, 1.7e308]
        assert apply(spark, numeric.null_if_not_finite("v"), "double", values) == [
            None
        ] * 4 + [1.7e308]

    def test_round_binary_matches_numpy(self, spark):
        values = [0.125, 0.375, 2.675, -0.125, 1 / 3]
        rounded = apply(spark, numeric.round_binary("v", 2), "double", values)
        assert rounded == np.round(values, 2).tolist()

    def test_percent_is_null_for_zero_denominator(self, spark):
        assert apply(spark, numeric.percent(F.lit(1), "v"), "int", [0, 8]) == [
            None,
            12.5,
        ]


class TestCalendar:
    def test_maps_months_to_seasons_and_labels(self, spark):
        months = list(calendar.MONTHS)
        seasons = ["Chuva"] * 6 + ["Seca"] * 4 + ["Transição"] * 2
        assert apply(spark, calendar.season("v"), "int", months) == seasons
        assert apply(spark, calendar.month_label("v"), "int", months)[1::5] == [
            "Fev",
            "Jul",
            "Dez",
        ]

    def test_calendar_columns_for_dry_season_saturday(self, spark):
        df = make_df(spark, "t timestamp_ntz", [(datetime(2024, 9, 7, 6, 59),)])
        assert collect_records(
            df.withColumns(calendar.calendar_columns("t")).drop("t")
        ) == [
            {
                "year": 2024,
                "month": 9,
                "day": 7,
                "hour": 6,
                "weekday": 5,
                "is_weekend": 1,
            }
            | {"season": "seca", "is_dry_season": 1}
            | {"hour_sin": 1, "hour_cos": 0, "month_sin": -1, "month_cos": 0}
        ]

    def test_cyclical_encoding_lies_on_unit_circle(self, spark):
        sine, cosine = calendar.encode_cyclical("hour", "v", 24).values()
        radii = apply(spark, F.hypot(sine, cosine), "int", list(calendar.HOURS))
        assert radii == pytest.approx([1] * 24)

    def test_timestamps_are_unaffected_by_dst(self, spark):
        times = [datetime(2024, 3, 10, hour, 30) for hour in (1, 2, 3)]
        hour_starts = apply(spark, calendar.hour_start("v"), "timestamp_ntz", times)
        micros = apply(spark, calendar.elapsed_micros("v"), "timestamp_ntz", times)
        assert hour_starts == [time.replace(minute=0) for time in times]
        assert np.diff(micros).tolist() == [3_600_000_000] * 2

    def test_weeks_start_on_monday(self, spark):
        days = [date(2024, 12, 29), date(2024, 12, 30), date(2025, 1, 5)]
        mondays = [date(2024, 12, 23), date(2024, 12, 30), date(2024, 12, 30)]
        assert apply(spark, calendar.week_start("v"), "date", days) == mondays

    def test_chart_labels(self, spark):
        assert apply(spark, calendar.hour_label("v"), "int", [8]) == ["8h"]
        assert apply(spark, calendar.day_label("v"), "date", [date(2024, 3, 9)]) == [
            "03-09"
        ]


class TestRiding:
    @pytest.mark.parametrize(
        ("month", "scores"),
        [(1, [100, 98, 92, 20, 0, None]), (8, [90, 88, 82, 10, 0, None])],
    )
    def test_outing_score_rounds_half_even_and_stays_in_range(
        self, spark, month, scores
    ):
        pm25_levels = [0.0, 1.5625, 4.6875, 50.0, 500.0, None]
        score_expr = riding.outing_score(F.col("v"), F.lit(month))
        assert apply(spark, score_expr, "double", pm25_levels) == scores

    @pytest.mark.parametrize("bands", [riding.ADVICE_BANDS, riding.FINE_ADVICE_BANDS])
    def test_band_lower_bounds_are_inclusive(self, spark, bands):
        lower_bounds, labels = map(list, zip(*bands))
        band = riding.classify_score(F.col("v"), bands)
        assert apply(spark, band, "int", lower_bounds) == labels
        assert (
            apply(spark, band, "int", [score - 1 for score in lower_bounds[:-1]])
            == labels[1:]
        )

    def test_recommend_gear(self, spark):
        conditions = [
            (12.0, 40.0, 5.0000001, 5),
            (None, None, None, 6),
            (25.0, None, 0.0, 9),
            (25.1, 41.0, 5.1, 1),
        ]
        df = make_df(
            spark, "pm25 double, no2 double, rain double, month int", conditions
        )
        advice_df = df.withColumn(
            "advice", riding.recommend_gear(*map(F.col, df.columns))
        )
        assert column(advice_df, "advice", "month") == [
            [
                "filter_helmet",
                "extra_caution",
                "n95_mask",
                "closed_visor",
                "rain_cover",
            ],
            ["standard"],
            ["lined_jacket"],
            ["filter_helmet", "extra_caution"],
        ]

    def test_null_temperature_is_unfavourable_and_defaults_to_heavy_jacket(self, spark):
        temperatures = [None, 22.0, 29.9, 30.0]
        favourable = riding.is_favourable(F.lit(19), F.col("v"))
        assert apply(spark, favourable, "double", temperatures) == [
            False,
            True,
            True,
            False,
        ]
        jackets = apply(
            spark, riding.recommend_jacket(F.col("v")), "double", temperatures
        )
        assert jackets == ["Pesada"] * 2 + ["Leve/Ventilada"] * 2


class TestStatistics:
    @staticmethod
    def fit(spark: SparkSession, xs: list, ys: list) -> tuple:
        df = make_df(spark, "x double, y double", zip(xs, ys))
        trend_exprs = statistics.trend_line("x", "y")
        return tuple(df.agg(statistics.correlation("x", "y"), *trend_exprs).first())

    def test_trend_line_and_correlation_match_numpy(self, spark):
        xs, ys = np.random.default_rng(1).normal(size=(2, 50)).tolist()
        expected = (np.corrcoef(xs, ys)[0, 1], *np.polyfit(xs, ys, 1))
        assert self.fit(spark, xs, ys) == pytest.approx(expected)

    def test_undefined_statistics_are_null_for_constant_or_empty_input(self, spark):
        assert self.fit(spark, [0.1] * 3, [1, 2, 3]) == (None, None, None)
        assert self.fit(spark, [1, 2, 3], [4] * 3) == (None, 0, 4)
        assert self.fit(spark, [], []) == (None, None, None)

    def test_error_metrics(self, spark):
        df = make_df(spark, "actual double, guess double", [(1, 2), (3, 3), (5, 2)])
        metrics = df.agg(*statistics.error_metrics("actual", "guess")).first()
        assert tuple(metrics) == pytest.approx((4 / 3, 1 - 10 / 8))

    def test_ties_within_floating_point_error_resolve_to_first_label(self, spark):
        df = make_df(
            spark, "label int, mean double", [(0, None), (1, 0.1 + 0.2), (2, 0.3)]
        )
        agg_exprs = [
            fn("label", "mean") for fn in (statistics.lowest_by, statistics.highest_by)
        ]
        assert tuple(df.agg(*agg_exprs).first()) == (1, 1)
