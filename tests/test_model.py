"""Evaluate the models on held-out data, using a few trees instead of the full 200."""

from __future__ import annotations

import math
from datetime import timedelta
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import timestamp_ntz_literal
from airshed.model import backtest, boosting, features, forecast, scenarios
from airshed.model.boosting import BoostingConfig
from airshed.model.features import FEATURES
from airshed.model.registry import ModelRegistry
from airshed.operators.frames import create_local_df
from airshed.plans.training import run_backtest, train_model
from airshed.queries import catalogue, has_sql, model
from airshed.queries.inputs import clean_hours
from airshed.sources.tables import RIDE_SCENARIOS
from airshed.storage.lake import Lake
from airshed.storage.tables import materialise
from tests import awkward
from tests.helpers import (
    START,
    assert_same_table,
    at,
    column,
    make_df,
    collect_records,
    write_data_dir,
)

SMALL_BOOSTING_CONFIG = BoostingConfig(trees=4)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def mean_absolute_error(actual: pd.Series, predicted: pd.Series | float) -> float:
    return (actual - predicted).abs().mean()


def make_scenario_row(scenario_id: int, **overrides) -> dict:
    defaults = {
        "hour_of_day": 18,
        "month_no": 5,
        "pm25_last": 4,
        "rain_6h": 0,
        "no2": 10,
        "co": 0.3,
    }
    return {"scenario_id": scenario_id, "requested_at": START} | defaults | overrides


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    requests = [
        make_scenario_row(0),
        make_scenario_row(1),
        make_scenario_row(
            2, pm25_last=80, hour_of_day=6, month_no=8, rain_6h=50, no2=80, co=3
        ),
        make_scenario_row(3, hour_of_day=24),
        make_scenario_row(4, month_no=0),
        make_scenario_row(5, co=math.nan),
        make_scenario_row(6, no2=None),
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("learnable"),
        station_sheets=awkward.generate_training_sheet_rows(),
        ride_scenarios=requests * 2,
    )


@pytest.fixture
def few_trees():
    """Patch `boosting.fit` to assert that queries request the full model but train a small one."""
    original_fit = boosting.fit

    def fit_small_model(train: DataFrame, size: BoostingConfig, n_rows: int = 0):
        assert (size.trees, size.depth, size.learning_rate, size.seed) == (
            200,
            6,
            0.05,
            42,
        )
        return original_fit(train, SMALL_BOOSTING_CONFIG, n_rows)

    with mock.patch.object(boosting, "fit", fit_small_model):
        yield


@pytest.fixture(scope="module")
def hours(spark, data_dir):
    return materialise(clean_hours(spark, data_dir), "hours")


@pytest.fixture(scope="module")
def feature_rows(hours):
    return materialise(features.build_features(hours), "features")


@pytest.fixture(scope="module")
def trained(spark, hours, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("model")))
    return train_model(lake, hours, SMALL_BOOSTING_CONFIG), ModelRegistry(lake)


class TestSplits:
    def test_random_split_holds_out_20_percent_regardless_of_partitioning(
        self, spark, data_dir, feature_rows
    ):
        split_df = model.model_random_split(spark, data_dir)
        pdf = to_pandas(split_df).assign(network="all")
        for group_key in (pdf.network, pdf.site, pdf.measured_at.dt.to_period("M")):
            for _, is_test in (pdf.split == "test").groupby(group_key):
                assert (
                    abs(is_test.sum() - len(is_test) / 5)
                    <= 2 * math.sqrt(len(is_test)) + 1
                )
        repartitioned_df = features.random_split(feature_rows.repartition(13))
        assert_same_table(repartitioned_df.select(split_df.columns), split_df)

    @pytest.mark.parametrize(
        ("hours_in", "cutoff"),
        [
            (range(10), 7),
            (range(11), 8),
            ([0, 1, 1, 1, 1], 1),
            ([0, 0, 0, 0, 1], 0),
            ([3], 3),
        ],
    )
    def test_cutoff_is_earliest_timestamp_covering_80_percent_of_rows(
        self, spark, hours_in, cutoff
    ):
        df = make_df(
            spark, "measured_at timestamp_ntz", [(at(hours=n),) for n in hours_in]
        )
        assert features.compute_training_cutoff(df) == at(hours=cutoff)


class TestBoostedTrees:
    def test_saved_model_reproduces_metrics_and_beats_mean_baseline(
        self, trained, feature_rows
    ):
        run, registry = trained
        train, test = features.get_train_test_sets(features.random_split(feature_rows))
        scored = to_pandas(boosting.predict(registry.load_latest(), test))
        r2 = 1 - ((scored.pm25 - scored.pm25_pred) ** 2).mean() / scored.pm25.var(
            ddof=0
        )

        assert (run["n_train"], run["n_test"]) == (train.count(), len(scored))
        assert run["mae"] == round(
            mean_absolute_error(scored.pm25, scored.pm25_pred), 3
        )
        assert run["r2"] == round(r2, 3)
        assert (
            run["mae"]
            < mean_absolute_error(scored.pm25, to_pandas(train).pm25.mean()) / 2
        )

    def test_recording_a_run_preserves_earlier_runs_and_saved_model(self, trained):
        run, registry = trained
        new_run = registry.record({"model": "none"}, [], {"mae": None})
        assert column(registry.runs(), "run_id", "run_at") == [
            run["run_id"],
            new_run["run_id"],
        ]
        assert (
            registry.load_latest().stages[-1].getNumTrees == SMALL_BOOSTING_CONFIG.trees
        )

    def test_feature_importance_is_share_of_explained_variance(
        self, spark, feature_rows
    ):
        step_target = F.expr("if(hour_sin > 0, 3.0D, 0) + if(hour_cos > 0.1, 1, 0)")
        df = feature_rows.withColumns({"pm25": step_target, "co": F.lit(1.0)})
        importances = boosting.compute_feature_importances(
            boosting.fit(df, SMALL_BOOSTING_CONFIG), df
        )
        first, second, *_, last = collect_records(
            boosting.rank_features(spark, importances), "rank_no"
        )
        assert sum(importances.values()) == pytest.approx(1)
        assert (first["feature"], second["feature"]) == ("hour_sin", "hour_cos")
        assert (first["importance"], second["importance"]) == pytest.approx(
            (0.9, 0.1), abs=0.01
        )
        assert (last["feature"], last["importance"]) == ("co", 0)

    def test_training_omits_gas_features_when_columns_are_missing(self, lake, hours):
        run = train_model(lake, hours.drop(*features.GASES), BoostingConfig(trees=1))
        assert run["features"] == list(run["feature_importance"]) == FEATURES[:-2]

    def test_named_queries_match_training_run(
        self, spark, data_dir, trained, few_trees
    ):
        run, _ = trained
        (summary,) = collect_records(model.gold_model_train(spark, data_dir))
        assert (
            summary["run_id"] != run["run_id"]
            and summary["features"].split(",") == FEATURES
        )
        assert (summary["n_rows"], summary["mae"]) == (
            run["n_train"] + run["n_test"],
            run["mae"],
        )
        ranked_df = model.pm25_feature_importance(spark, data_dir).select(
            "feature", "importance"
        )
        assert dict(ranked_df.collect()) == pytest.approx(run["feature_importance"])

    def test_feature_labels(self):
        names = ["pm25_lag1", "rain_acc6", "hour_sin", "month_cos", "is_dry", "co"]
        labels = ["PM25 lag1", "Chuva acc6", "Hora sin", "Mês cos", "is dry", "co"]
        assert [boosting.feature_label(name) for name in names] == labels

    def test_temporal_holdout_trains_only_on_earlier_hours(
        self, spark, data_dir, feature_rows, few_trees
    ):
        train, test = features.get_train_test_sets(
            features.temporal_split(feature_rows)
        )
        predictions_df = model.pm25_temporal_holdout(spark, data_dir)
        scored = to_pandas(predictions_df).sort_values(["measured_at", "site"])
        assert len(scored) == test.count()
        assert scored.abs_error.mean() < mean_absolute_error(
            scored.pm25, to_pandas(train).pm25.mean()
        )

        perturbed_df = train.unionByName(test.withColumn("pm25", F.lit(400.0))).drop(
            "split"
        )
        rescored_df = boosting.predict_temporal_holdout(perturbed_df)
        assert_same_table(
            rescored_df.drop("pm25", "abs_error"),
            predictions_df.drop("pm25", "abs_error"),
        )

        preview = to_pandas(boosting.preview_predictions(predictions_df)).sort_values(
            "point_no"
        )
        assert preview.point_no.tolist() == list(range(120))
        assert preview.site.tolist() == scored.site.head(120).tolist()
        assert (
            preview.pm25_pred.tolist() == scored.pm25_pred.head(120).round(2).tolist()
        )


class TestScenarios:
    def test_each_request_is_scored_once_or_flagged_invalid(
        self, spark, data_dir, few_trees
    ):
        results = collect_records(
            model.scenario_scoring(spark, data_dir), "scenario_id"
        )
        clean_air, clean_air_repeat, polluted, *invalid = results
        assert clean_air | {"scenario_id": 1} == clean_air_repeat
        assert (clean_air["band"], clean_air["advice"]) == (
            "Ótimo para sair",
            ["standard"],
        )
        assert clean_air["score"] == round(100 - 80 * clean_air["pm25_pred"] / 50)
        assert (polluted["band"], len(polluted["advice"])) == (
            "Evite ou use EPI completo",
            6,
        )
        assert [list(result.values())[1:] for result in invalid] == [
            [False] + [None] * 4
        ] * 4

    def test_scores_are_null_without_a_model(self, spark):
        requests = create_local_df(spark, RIDE_SCENARIOS.schema, [make_scenario_row(0)])
        assert scenarios.score_requests(requests, None).collect() == [
            (0, True, *[None] * 4)
        ]


class TestForecast:
    def test_forecast_covers_holdout_and_beats_naive_baselines(
        self, spark, data_dir, hours, feature_rows
    ):
        observed = to_pandas(hours.select("site", "measured_at", "pm25")).dropna()
        targets = observed.assign(measured_at=observed.measured_at - forecast.HORIZON)
        examples = observed.merge(
            targets, on=["site", "measured_at"], suffixes=("", "_later")
        )
        cutoff = features.compute_training_cutoff(feature_rows)
        train_mean = examples[
            examples.measured_at + forecast.HORIZON <= cutoff
        ].pm25_later.mean()

        forecasts = to_pandas(model.pm25_forecast_6h(spark, data_dir))
        mae = mean_absolute_error(forecasts.pm25_actual, forecasts.pm25_pred)
        assert len(forecasts) == (examples.measured_at > cutoff).sum()
        assert forecasts.pm25_pred.between(0, 500).all()
        assert mae < mean_absolute_error(forecasts.pm25_actual, train_mean)
        assert mae < mean_absolute_error(forecasts.pm25_actual, forecasts.pm25_now)

    def test_forecast_does_not_use_future_data(self, hours):
        cutoff = at(days=220)
        as_of = timestamp_ntz_literal(cutoff + timedelta(days=30))
        pm25_offset = F.when(F.col("measured_at") > as_of, 200).otherwise(0)

        def get_forecasts_as_of(hourly_df: DataFrame) -> DataFrame:
            forecasts = forecast.forecast_after_cutoff(hourly_df, cutoff)
            return forecasts.where(F.col("issued_at") <= as_of).drop("pm25_actual")

        expected_df = get_forecasts_as_of(hours)
        assert not expected_df.isEmpty()
        perturbed_df = hours.withColumn("pm25", F.col("pm25") + pm25_offset)
        assert_same_table(get_forecasts_as_of(perturbed_df), expected_df)


class TestWithoutLeakage:
    def test_features_do_not_leak_current_or_future_targets(self, hours):
        original_df = features.build_leak_free_features(hours)
        first_time = original_df.agg(F.min("measured_at")).first()[0]
        for cutoff in (first_time, first_time + timedelta(days=20)):
            is_perturbed = F.col("measured_at") >= timestamp_ntz_literal(cutoff)
            perturbed_df = hours.withColumn(
                "pm25", F.col("pm25") + 100 * is_perturbed.cast("int")
            )
            features_up_to_cutoff = [
                df.where(F.col("measured_at") <= timestamp_ntz_literal(cutoff)).drop(
                    "pm25"
                )
                for df in (original_df, features.build_leak_free_features(perturbed_df))
            ]
            assert_same_table(*features_up_to_cutoff)

    def test_drops_hours_without_history(self, hours):
        assert features.build_leak_free_features(
            hours.dropna(subset=features.MEASUREMENT_COLUMNS).limit(1)
        ).isEmpty()

    def test_model_beats_mean_baseline_on_temporal_holdout(
        self, spark, data_dir, hours, few_trees
    ):
        scored = to_pandas(model.leak_free_model_train(spark, data_dir))
        pdf = to_pandas(features.build_leak_free_features(hours))
        is_train = pdf["measured_at"] < scored["measured_at"].min()
        assert is_train.mean() >= 0.8 and len(scored) == (~is_train).sum()
        train_mean = pdf["pm25"][is_train].mean()
        assert scored["baseline_error"].mean() == pytest.approx(
            mean_absolute_error(scored["pm25"], train_mean)
        )
        assert scored["abs_error"].mean() < scored["baseline_error"].mean()


def test_backtest_matches_refitting_each_month(lake, hours, feature_rows):
    pdf = to_pandas(feature_rows)
    month_starts = pdf.measured_at.dt.to_period("M").dt.start_time.dt.date
    folds = collect_records(run_backtest(lake, hours), "month_start")
    assert [fold["month_start"] for fold in folds] == sorted(set(month_starts))[1:]
    assert ModelRegistry(lake).runs().count() == len(folds)

    for fold in folds:
        train = pdf[month_starts < fold["month_start"]]
        test = pdf[month_starts == fold["month_start"]]
        feature_cols = [name for name in FEATURES if train[name].nunique() > 1]
        scaled = (pdf[feature_cols] - train[feature_cols].mean()) / train[
            feature_cols
        ].std(ddof=0)
        x_train = scaled.loc[train.index].to_numpy()
        train_mean = train.pm25.mean()
        penalty = backtest.RIDGE * len(train) * np.eye(len(feature_cols))
        weights = np.linalg.solve(
            x_train.T @ x_train + penalty, x_train.T @ (train.pm25 - train_mean)
        )
        predicted = train_mean + scaled.loc[test.index] @ weights

        assert (fold["n_train"], fold["n_test"]) == (len(train), len(test))
        assert fold["baseline_mae"] == pytest.approx(
            mean_absolute_error(test.pm25, train_mean)
        )
        assert fold["mae"] == pytest.approx(mean_absolute_error(test.pm25, predicted))
    assert (
        sum(fold["n_test"] * (fold["baseline_mae"] - fold["mae"]) for fold in folds) > 0
    )


QUERIES_WITHOUT_SQL = [
    name for name in catalogue() if hasattr(model, name) and not has_sql(name)
]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert catalogue()[name](spark, empty_data).count() == 0
