"""Test that each approximation is within its documented error bound of the exact result."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import configured, run_sql, write_tables
from touchline.plans import evaluation, evaluation_sql, history, inputs_sql
from touchline.settings import TASK_ROWS


@pytest.fixture(scope="module")
def crowded_scores_dir(tmp_path_factory) -> str:
    """Write forecasts with scores too concentrated for equal-width bins. Match `k` has outcome `k`; draws are rare."""
    rng = np.random.default_rng(0)
    outcomes = rng.choice(3, 20_000, p=[0.3, 0.001, 0.699])
    signal = rng.normal(size=(len(outcomes), 3)) + np.eye(3)[outcomes]
    scores_by_model = {
        "narrow": 0.3 + 1e-9 * signal,
        "long tail": np.exp(20 * signal),
        "tied": signal.clip(min=1).round(1),
    }
    forecasts = [
        (None, model, int(outcome), 2, class_scores)
        for model, scores in scores_by_model.items()
        for outcome, class_scores in zip(outcomes, scores.tolist())
    ]
    forecasts.append((None, "one-sided", 2, 2, [0.1, 0.2, 0.7]))
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        match_records=[(outcome, None, 1, 2, outcome, 1) for outcome in range(3)],
        forecasts=[
            (forecast_id, *forecast) for forecast_id, forecast in enumerate(forecasts)
        ],
    )


def test_approx_auc_is_within_error_bound(spark, crowded_scores_dir):
    exact = run_sql(
        f"{evaluation_sql.CLASS_AUC} ORDER BY ALL", crowded_scores_dir
    ).to_pylist()
    estimates = sorted(evaluation.approx_class_auc(spark, crowded_scores_dir).collect())
    assert list(map(list, estimates)) == [
        pytest.approx(list(row.values()), abs=0.0025) for row in exact
    ]


def test_approx_roc_curves_are_within_error_bound(spark, crowded_scores_dir):
    exact = (
        run_sql(evaluation_sql.ROC_CURVES, crowded_scores_dir)
        .to_pandas()
        .sort_values("point_no")
    )
    estimates = (
        evaluation.approx_roc_curves(spark, crowded_scores_dir)
        .toPandas()
        .sort_values("grid_no")
    )
    exact, estimates = (
        dict(list(table.groupby(["model_name", "class_id"])))
        for table in (exact, estimates)
    )
    assert estimates.keys() == exact.keys()
    for key, grid in estimates.items():
        assert grid["fpr"].tolist() == [step / 100 for step in range(101)]
        tpr, exact_curve = grid["tpr_estimate"].to_numpy(), exact[key]
        lower, upper = (
            np.interp(grid["fpr"] + shift, exact_curve["fpr"], exact_curve["tpr"])
            for shift in (-0.005, 0.005)
        )
        assert (lower - 1e-12 <= tpr).all() and (tpr <= upper + 1e-12).all()
        assert (np.diff(tpr) >= 0).all() and tpr[-1] == 1


@pytest.mark.parametrize(
    ("tables", "task_rows"), [("awkward_dir", 3), ("medium_dir", TASK_ROWS.default)]
)
def test_adjusted_ratings_match_ridge_regression_solution(
    spark, request, tables, task_rows
):
    data_dir = request.getfixturevalue(tables)
    matches = run_sql(inputs_sql.PLAYED_MATCHES, data_dir).to_pandas()
    teams = np.unique(matches[["home_team_api_id", "away_team_api_id"]])
    is_home, is_away = (
        matches[[f"{side}_team_api_id"]].to_numpy() == teams
        for side in ("home", "away")
    )
    design = is_home.astype(float) - is_away
    margins = (matches["home_team_goal"] - matches["away_team_goal"]).to_numpy()
    exact = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(teams)),
        design.T @ (margins - margins.mean()),
    )

    with configured(spark, {TASK_ROWS.key: str(task_rows)}):
        ratings = (
            history.opponent_adjusted_strength(spark, data_dir)
            .toPandas()
            .sort_values("team_api_id")
        )
    assert ratings["team_api_id"].tolist() == teams.tolist()
    assert ratings["match_count"].tolist() == np.abs(design).sum(axis=0).tolist()
    assert ratings["goal_difference"].tolist() == (margins @ design).tolist()
    np.testing.assert_allclose(ratings["rating"], exact, atol=0.005)
