from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    read_stored_models,
    write_tables,
)
from touchline.errors import MissingModelError
from touchline.functions.outcomes import PROBABILITY_COLUMNS
from touchline.learning import scoring
from touchline.learning.scoring import score, score_with_model_table, score_with_models
from touchline.plans import cohorts, inputs, predictions, predictions_sql
from touchline.sources.schemas import FEATURES
from touchline.sources.tables import table_path
from touchline.stores.model_store import ModelStore


def test_what_if_grid_scores_and_aggregates_all_combinations(
    spark, small_dir, tmp_path
):
    summary = predictions.what_if_grid(spark, small_dir, str(tmp_path)).toPandas()
    summary = summary.set_index(["model_name", "rating_difference"])
    assert sorted(summary.index) == list(
        itertools.product(["ga", "logreg", "mlp"], np.arange(-40, 41) / 2)
    )
    assert spark.read.parquet(f"{tmp_path}/what_if_grid").count() == 3 * 2_161_971

    records = read_stored_models(spark, table_path(small_dir, "saved_models"))
    other_feature_values = (range(-15, 16), np.arange(21) / 20, np.arange(-20, 21) / 10)
    for name, rating in itertools.product(["ga", "logreg", "mlp"], [-20, -7.5, 20]):
        grid = pd.DataFrame(
            itertools.product([1], [rating], *other_feature_values), columns=FEATURES
        )
        probabilities = brute_force.predictor_from_record(records[name])(grid)
        expected = [
            *np.bincount(probabilities.argmax(axis=1), minlength=3),
            *probabilities.mean(axis=0),
        ]
        assert summary.loc[name, rating].tolist() == pytest.approx(expected)


def test_extreme_features_give_valid_probabilities_and_ties_predict_away_win(
    spark, awkward_dir
):
    models = inputs.saved_models(spark, awkward_dir).load_each("logreg", "mlp", "blank")
    features_df = spark.createDataFrame(
        [[sign * 1e15] * len(FEATURES) for sign in (1, -1)], list(FEATURES)
    )
    for row in score_with_models(features_df, models).collect():
        probabilities = [row[column] for column in PROBABILITY_COLUMNS]
        assert sorted(probabilities) == (
            [1 / 3] * 3 if row["model_name"] == "blank" else [0, 0, 1]
        )
        assert row["prediction"] == np.argmax(probabilities)


@pytest.mark.parametrize("plans", ["spark", "large_scale_plans"])
def test_large_model_table_matches_per_model_scoring(
    spark, awkward_dir, request, plans
):
    request.getfixturevalue(plans)
    models_df = inputs.saved_models(spark, awkward_dir).table()
    features_df = spark.range(7).selectExpr(
        "id", *(f"sin(id + {n}) AS {feature}" for n, feature in enumerate(FEATURES))
    )
    replica_names = F.expr(
        "explode(transform(sequence(1, 12), copy -> concat(model_name, copy)))"
    )
    expected = score_with_model_table(features_df, models_df).withColumn(
        "model_name", replica_names
    )
    assert expected.count() == 7 * 5 * 12
    assert_same_rows(
        score_with_model_table(
            features_df, models_df.withColumn("model_name", replica_names)
        ),
        expected,
    )
    assert score_with_model_table(features_df, models_df.limit(0)).isEmpty()


def test_logistic_avoids_python_udf_and_network_udf_runs_once(spark, awkward_dir):
    store = inputs.saved_models(spark, awkward_dir)
    features_df = spark.range(3).selectExpr(
        *(f"id AS {feature}" for feature in FEATURES)
    )
    assert "Python" not in get_executed_plan(score(features_df, store.load("logreg")))
    assert (
        get_executed_plan(score(features_df, store.load("mlp"))).count(
            "network_scores("
        )
        == 1
    )


def test_logistic_and_rejected_requests_avoid_python_udf_and_sort(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("a request reached Python")

    monkeypatch.setattr(scoring, "_routed_scores", fail_if_called)
    cases = [("logreg", 0.0), ("mlp", 99.0), ("mlp", None), ("absent", 0.0)]
    requests = [
        (scenario_id, None, model, 1, rating, 0.0, 0.5, 0.0)
        for scenario_id, (model, rating) in enumerate(cases)
    ]
    scenarios_path = table_path(
        write_tables(tmp_path, scenarios=requests * 2), "scenarios"
    )
    scored_df = predictions.score_scenarios(
        spark, scenarios_path, table_path(awkward_dir, "saved_models")
    )
    assert "Sort" not in get_executed_plan(scored_df)
    assert [row.status for row in sorted(scored_df.collect())] == [
        "ok",
        "out_of_range",
        "missing_value",
        "unknown_model",
    ]

    ModelStore(spark, f"{tmp_path}/models").save(
        "logreg", inputs.saved_models(spark, awkward_dir).load("logreg")
    )
    assert "Python" not in get_executed_plan(
        predictions.score_scenarios(spark, scenarios_path, f"{tmp_path}/models")
    )


@pytest.mark.parametrize("plans", ["spark", "large_scale_plans"])
def test_explanations_match_brute_force_shapley_values(
    spark, awkward_dir, request, plans
):
    request.getfixturevalue(plans)
    baseline = {
        "rating_difference": 0,
        "form_difference": 0,
        "h2h_home_win_rate": 0.5,
        "recent_goal_diff": 0,
    }
    records = read_stored_models(spark, table_path(awkward_dir, "saved_models"))
    expected = {}
    for name, scenarios in (
        run_sql(predictions_sql.SCORED_SCENARIOS, awkward_dir)
        .to_pandas()
        .groupby("model_name")
    ):
        model, contributions = brute_force.predictor_from_record(
            records[name]
        ), dict.fromkeys(baseline, 0)
        for order in itertools.permutations(baseline):
            step_probs = [
                model(
                    scenarios.assign(
                        **{masked: baseline[masked] for masked in order[step:]}
                    )
                )
                for step in range(5)
            ]
            for feature, delta in zip(order, np.diff(step_probs, axis=0)):
                contributions[feature] = contributions[feature] + delta / 24
        for feature in baseline:
            for scenario_id, value, contribution in zip(
                scenarios["scenario_id"], scenarios[feature], contributions[feature]
            ):
                expected[scenario_id, name, feature] = pytest.approx(
                    [value, *contribution], abs=1e-12
                )
    explanations = predictions.what_if_explanations(spark, awkward_dir).collect()
    assert len(explanations) == len(expected) > 0
    assert {row[:3]: list(row[3:]) for row in explanations} == expected


def test_errors_identify_missing_store_model_or_scaler(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "models")
    with pytest.raises(MissingModelError, match=f"no model store at {path}"):
        predictions.score_scenarios(spark, table_path(awkward_dir, "scenarios"), path)
    with pytest.raises(MissingModelError, match="no model named logreg"):
        predictions.upcoming_match_predictions(spark, awkward_dir, path)

    baseline_df = (
        inputs.saved_models(spark, awkward_dir).table().where("model_name = 'logreg'")
    )
    ModelStore(spark, path).save_all(
        baseline_df.withColumn("feature_mean", F.expr("NULL::array<double>"))
    )
    with pytest.raises(MissingModelError, match="no model named mlp, ga"):
        predictions.what_if_probability_rows(spark, awkward_dir, path)
    with pytest.raises(MissingModelError, match="logreg .* has no scaler"):
        predictions.predict_scenarios(spark, awkward_dir, path)
    with pytest.raises(MissingModelError, match="logreg .* has no scaler"):
        predictions.score_match_history(spark, awkward_dir, model_store=path)


def test_cohort_comparison_does_not_score_training_rows(spark, small_dir, monkeypatch):
    is_test_flags = []

    def scoring_spy(df, models):
        is_test_flags.extend(
            is_test for (is_test,) in df.select("is_test").distinct().collect()
        )
        return scoring.score_with_own_logistic(df, models)

    monkeypatch.setattr(cohorts, "score_with_own_logistic", scoring_spy)
    assert (
        not cohorts.cohort_versus_global(spark, small_dir)
        .where("train_rows > 0")
        .isEmpty()
    )
    assert is_test_flags == [True]
