from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, run_sql
from touchline.errors import MissingModelError
from touchline.functions.outcomes import PROBABILITY_COLUMNS
from touchline.operators.outlook import project_season_points
from touchline.plans import inputs_sql, predictions, predictions_sql
from touchline.sources.schemas import DOUBLE, INT, LONG, MATCH_FIELDS, struct
from touchline.sources.tables import create_small_dataframe

MATCH_SCHEMA = struct(
    match_api_id=LONG,
    **MATCH_FIELDS,
    match_outcome=INT,
    **dict.fromkeys(PROBABILITY_COLUMNS, DOUBLE),
)


def reference_points_quantiles(
    win_probs: np.ndarray, draw_probs: np.ndarray, quantiles: list[float]
) -> np.ndarray:
    """Compute quantiles of total points by convolving the per-match points distributions."""
    pmf = np.ones(1)
    for p_win, p_draw in zip(win_probs, draw_probs):
        pmf = np.convolve(pmf, [1 - p_win - p_draw, p_draw, 0, p_win])
    return np.searchsorted(pmf.cumsum(), quantiles)


def test_outlook_matches_convolution_of_predictions(spark, awkward_dir):
    appearances = run_sql(
        f"""SELECT {inputs_sql.SEASON} AS season, team_api_id, {inputs_sql.POINTS} AS points,
                   if(side = 'home', p_home, p_away) AS win, p_draw AS draw
            FROM ({inputs_sql.appearances(inputs_sql.RATED_MATCHES)})
            LEFT JOIN (SELECT * EXCLUDE (match_date) FROM ({predictions_sql.UPCOMING_MATCH_PREDICTIONS}))
            USING (match_api_id) WHERE match_date IS NOT NULL""",
        awkward_dir,
    ).to_pandas()
    expected = {}
    for key, group in appearances.groupby(["season", "team_api_id"]):
        upcoming = group.dropna()
        points = group["points"].sum()
        projected_gains = [
            (3 * upcoming["win"] + upcoming["draw"]).sum(),
            *reference_points_quantiles(
                upcoming["win"], upcoming["draw"], [0.05, 0.95]
            ),
        ]
        expected[key] = pytest.approx(
            [
                len(group) - len(upcoming),
                len(upcoming),
                points,
                *(points + pd.Series(projected_gains)),
            ]
        )
    outlook_df = predictions.season_points_outlook(spark, awkward_dir)
    assert {row[:2]: list(row[2:]) for row in outlook_df.collect()} == expected
    assert [dtype for _, dtype in outlook_df.dtypes] == [
        "int",
        *["bigint"] * 4,
        "double",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        predictions.season_points_outlook(spark, awkward_dir), outlook_df, tolerance=0
    )
    with pytest.raises(MissingModelError, match="no model named absent"):
        predictions.season_points_outlook(spark, awkward_dir, model="absent")


def test_intervals_are_accurate_for_many_unplayed_matches_and_extreme_probabilities(
    spark,
):
    home_teams = [
        (3000, 0.45, 0.25),
        (401, 0.5, 0),
        (399, 0.5, 0),
        (3000, 0.9995, 0.0001),
        (2500, 0.05, 0),
        (500, 1, 0),
    ]
    matches = [
        (
            match_id,
            datetime(2024, 8, 1),
            team_id,
            100 + team_id,
            None,
            None,
            None,
            1 - p_win - p_draw,
            p_draw,
            p_win,
        )
        for team_id, (num_matches, p_win, p_draw) in enumerate(home_teams)
        for match_id in range(num_matches)
    ]
    outlook = sorted(
        project_season_points(
            create_small_dataframe(spark, matches, MATCH_SCHEMA)
        ).collect()
    )
    for row, (num_matches, p_win, p_draw) in zip(outlook, home_teams):
        bounds = reference_points_quantiles(
            np.full(num_matches, p_win),
            np.full(num_matches, p_draw),
            [0.04, 0.06, 0.94, 0.96],
        )
        assert (
            bounds[0] <= row.points_low <= bounds[1]
            and bounds[2] <= row.points_high <= bounds[3]
        )
        assert row.expected_points == pytest.approx(num_matches * (3 * p_win + p_draw))
