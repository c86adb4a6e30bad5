"""Check reports against hand-calculated results on small tables. All names are fictional."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from tests.support import write_tables
from touchline.plans import cohorts, evaluation, ingest, searches


def assert_rows(df, expected: list[tuple]) -> None:
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


@pytest.fixture
def forecast_dir(tmp_path) -> str:
    """Match 1 is a home win, 2 a draw and 3 an away win. Model b has two conflicting forecasts for match 1."""
    return write_tables(
        tmp_path,
        match_records=[
            (1, None, 1, 2, 1, 0),
            (2, None, 1, 2, 0, 0),
            (3, None, 1, 2, 0, 1),
        ],
        forecasts=[
            *[(1, None, "a", 1, 2, [0.25, 0.25, 0.5])] * 2,
            (2, None, "a", 2, 0, [0.6, 0.2, 0.0]),
            (3, None, "b", 1, 0, None),
            (4, None, "b", 1, 2, None),
            (5, None, "b", 2, 1, None),
            (6, None, "b", 3, 1, None),
        ],
    )


def test_scoring_rules(spark, forecast_dir):
    # The second forecast is normalized to 0.75, 0.25 and 0.
    log_loss = (math.log(2) + math.log(4)) / 2
    brier = (0.375 + 1.125) / 2
    rps = (0.15625 + 0.28125) / 2
    assert_rows(
        evaluation.forecast_scoring_rules(spark, forecast_dir),
        [("a", 2, log_loss, brier, rps)],
    )


def test_calibration(spark, forecast_dir):
    assert_rows(
        evaluation.forecast_calibration(spark, forecast_dir, bins=2),
        [
            ("a", 0, 0, 1, 0.25, 0),
            ("a", 0, 1, 1, 0.6, 0),
            ("a", 1, 0, 2, 0.225, 0.5),
            ("a", 2, 0, 1, 0, 0),
            ("a", 2, 1, 1, 0.5, 1),
        ],
    )


def test_model_pair_comparison(spark, forecast_dir):
    assert_rows(
        evaluation.model_pair_comparison(spark, forecast_dir),
        [("a", "b", 2, 1, 1, 0, 1, 0, -0.5)],
    )


def test_search_trial_reports(spark, tmp_path):
    scores = [
        (0.4, 0.5, 0.5),
        (None, math.nan, None),
        (0.5, None, 0.3),
        (0.1, 0.9, 0.2),
    ]
    trials = [
        (7, generation, candidate, 10.0 * generation + candidate, 200, score)
        for generation, generation_scores in enumerate(scores, start=1)
        for candidate, score in enumerate(generation_scores)
    ]
    data_dir = write_tables(tmp_path, search_trials=trials + trials[:2])
    assert_rows(
        searches.best_trials(spark, data_dir),
        [
            (7, 1, 1, 11, 200, 0.5, 3, 0),
            (7, 3, 0, 30, 200, 0.5, 2, 1),
            (7, 4, 1, 41, 200, 0.9, 3, 0),
        ],
    )
    assert_rows(
        searches.elite_trials(spark, data_dir).select(
            "generation", "elite_rank", "candidate"
        ),
        [(1, 1, 2), (1, 2, 1), (3, 1, 0), (3, 2, 2), (4, 1, 1), (4, 2, 2)],
    )
    assert_rows(
        searches.search_progress(spark, data_dir, patience=2),
        [
            (7, 1, 0.5, 0.5, 0, False, False),
            (7, 2, None, 0.5, 1, False, False),
            (7, 3, 0.5, 0.5, 2, True, False),
            (7, 4, 0.9, 0.9, 0, False, True),
        ],
    )
    assert_rows(
        searches.search_winners(spark, data_dir, patience=2),
        [(7, True, 3, 1, 1, 11, 200, 0.5, 3, 0.9)],
    )


def test_cohort_name_check(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        teams=enumerate(["Alpha", "alpha ", "Twins", "Twins"]),
        cohorts=[("c", ["Alpha", "Twins", "ALPHA", "Omega", None])],
    )
    assert_rows(
        cohorts.cohort_name_check(spark, data_dir).select(
            "entry_no", "exact_teams", "near_teams", "status"
        ),
        [
            (1, 1, 1, "ok"),
            (2, 2, 0, "ambiguous"),
            (3, 0, 2, "misspelt"),
            (4, 0, 0, "unknown"),
            (5, 0, 0, "unknown"),
        ],
    )


def test_source_quality_report(spark, tmp_path):
    day = datetime(2024, 1, 1)
    data_dir = write_tables(
        tmp_path,
        teams=[(1, "Twins"), (2, "Twins"), (3, ""), (4, None)],
        team_attributes=[
            *[(1, *[50] * 6, day)] * 3,
            (2, None, *[50] * 5, day),
            (9, *[50] * 6, day),
        ],
        match_records=[
            (1, day, 1, 2, 1, 0),
            (2, day, 1, 2, -1, 0),
            (3, None, 1, 3, None, 0),
            (4, None, 9, 1, 0, 0),
        ],
    )
    assert_rows(
        ingest.source_quality_report(spark, data_dir),
        [
            ("match_records", "missing_date", 2, 4),
            ("match_records", "missing_goal", 1, 4),
            ("match_records", "negative_goal", 1, 4),
            ("match_records", "repeated_game", 1, 4),
            ("match_records", "unlisted_team", 1, 4),
            ("match_records", "unrated_team", 1, 4),
            ("team_attributes", "incomplete", 1, 5),
            ("team_attributes", "repeated_row", 2, 5),
            ("team_attributes", "unlisted_team", 1, 5),
            ("teams", "missing_name", 2, 4),
            ("teams", "shared_name", 2, 4),
        ],
    )
