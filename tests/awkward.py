"""Small input tables full of nulls, copies, ties and hot keys. Every name and remark is made up for the tests."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path
from random import Random
from typing import Any

from tests.support import write_tables

HOT_TEAM = 1
HOT_VISITOR = 2
UNASSESSED = 3
NEVER_COMPLETE = 4
UNLISTED = -5
TEAM_NAMES = {
    HOT_TEAM: "Touring XI",
    HOT_VISITOR: "Harbour Town",
    UNASSESSED: "harbour town ",
    NEVER_COMPLETE: "Caf\u00e9 United",
    6: "Cafe\u0301 United",
    7: "Twins",
    8: "Twins",
    9: "",
    10: None,
    11: "\U0001f3c6 d'Or, FC",
    2**62: "\uff21thletic",
    99: "Idle Rovers",
}
ACTIVE_TEAM_IDS = [team_id for team_id in (*TEAM_NAMES, UNLISTED) if team_id != 99]

COHORTS = [
    ("hot", ["Touring XI", "Harbour Town"]),
    ("shared name", ["Twins"]),
    ("a/b=c", ["Caf\u00e9 United", None, "Caf\u00e9 United", ""]),
    ("", ["\uff21thletic", "\U0001f3c6 d'Or, FC", None]),
    ("misspelt", [" HARBOUR TOWN", "CAF\u00c9 UNITED"]),
    ("no matches", ["Idle Rovers", "harbour town "]),
    ("empty", []),
    ("null", None),
    ("only null", [None]),
]

_START_DATE = datetime(2020, 8, 1)
_EDGE_CASE_DOUBLES = (None, math.nan, -math.inf, -0.0)
_FORECAST_MODEL_NAMES = (
    "logreg_v1",
    "logreg_v1",
    "mlp_v1",
    "MLP_v1",
    "form_rule",
    "one-sided",
    "\u00e9/\U0001f3c6",
    "",
)


def write_edge_case_tables(output_dir: Path) -> str:
    rng = Random(7)
    matches = _generate_matches(rng)
    match_ids = [match[0] for match in matches]
    return write_tables(
        output_dir,
        match_records=matches,
        teams=TEAM_NAMES.items(),
        team_attributes=_add_duplicates(rng, _generate_team_attributes(rng)),
        match_updates=_add_duplicates(rng, _generate_updates(rng, match_ids)),
        cohorts=COHORTS,
        scenarios=_add_duplicates(rng, _generate_scenarios(rng)),
        saved_models=_generate_models(rng),
        forecasts=_add_duplicates(rng, _generate_forecasts(rng, matches)),
        search_trials=_add_duplicates(rng, _generate_trials(rng)),
    )


def _randomly_replace(
    rng: Random, value: Any, *replacements: Any, odds: float = 0.06
) -> Any:
    return rng.choice(replacements or [None]) if rng.random() < odds else value


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 10% of the rows, repeat the first until it makes up a third of the table, and shuffle the result."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rows += [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_date(rng: Random) -> datetime | None:
    hot_date = datetime(2022, 2, 2)
    return _randomly_replace(
        rng,
        _START_DATE + timedelta(days=5 * rng.randrange(320)),
        None,
        hot_date,
        odds=0.25,
    )


def _generate_match_fields(rng: Random) -> tuple:
    home_id, away_id = rng.sample(ACTIVE_TEAM_IDS, 2)
    if rng.random() < 1 / 3:
        home_id, away_id = HOT_TEAM, HOT_VISITOR
    goals = (rng.randrange(3 + team_id % 3) for team_id in (home_id, away_id))
    return (
        _random_date(rng),
        home_id,
        away_id,
        *(_randomly_replace(rng, count, None, None, -1, 27) for count in goals),
    )


def _generate_matches(rng: Random) -> list[tuple]:
    match_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-100, 5000), 700)]
    return [(match_id, *_generate_match_fields(rng)) for match_id in match_ids]


def _generate_team_attributes(rng: Random) -> list[tuple]:
    rows = []
    for team_id in (
        team_id
        for team_id in ACTIVE_TEAM_IDS
        if team_id != UNASSESSED
        for _ in range(5)
    ):
        scores = [
            _randomly_replace(
                rng, rng.randrange(20, 60) + 10 * (team_id % 3), odds=0.03
            )
            for _ in range(6)
        ]
        rows.append(
            (
                team_id,
                None if team_id == NEVER_COMPLETE else scores[0],
                *scores[1:],
                _random_date(rng),
            )
        )
    return rows


def _generate_updates(rng: Random, match_ids: list[int]) -> list[tuple]:
    target_ids = [*match_ids[:25], *range(9000, 9015)]
    rows = []
    for update_id in range(120):
        sent_at = _randomly_replace(rng, datetime(2025, 4, 1 + rng.randrange(3)))
        match_date, home_id, away_id, *goals = _generate_match_fields(rng)
        fields = (
            match_date,
            _randomly_replace(rng, home_id),
            _randomly_replace(rng, away_id, home_id),
            *goals,
        )
        withdrawn = rng.choice([True, None, False, False, False])
        if withdrawn and rng.random() < 0.5:
            fields = (None,) * 5
        remark = _randomly_replace(
            rng, None, 'typed twice,\nthen "corrected"', odds=0.3
        )
        rows.append(
            (
                update_id,
                sent_at,
                _randomly_replace(rng, rng.choice(target_ids)),
                *fields,
                withdrawn,
                remark,
            )
        )
    return rows


def _generate_scenarios(rng: Random) -> list[tuple]:
    rows = []
    for scenario_id in range(400):
        features = (
            _randomly_replace(
                rng,
                rng.uniform(low, high),
                low,
                high,
                high + 1e-9,
                *_EDGE_CASE_DOUBLES,
                odds=0.15,
            )
            for low, high in ((-20.0, 20.0), (-15.0, 15.0), (0.0, 1.0), (-2.0, 2.0))
        )
        model_name = _randomly_replace(
            rng, "logreg", "mlp", "ga", "blank", "", "MLP", "logreg ", None, odds=0.5
        )
        asked_at = _randomly_replace(
            rng, datetime(2025, 3, 1 + rng.randrange(3), rng.choice([0, 23]))
        )
        rows.append(
            (
                scenario_id,
                asked_at,
                model_name,
                _randomly_replace(rng, 1, 0, None),
                *features,
            )
        )
    return rows


def _generate_models(rng: Random) -> list[tuple]:
    def build_model_row(name: str, weight_std: float, *hidden_sizes: int) -> tuple:
        layers = [
            {
                "weights": [
                    [rng.gauss(0, weight_std) for _ in range(n_inputs)]
                    for _ in range(n_units)
                ],
                "bias": [rng.gauss(0, weight_std) for _ in range(n_units)],
            }
            for n_inputs, n_units in pairwise([5, *hidden_sizes, 3])
        ]
        return name, [1.0, 0.5, 0.0, 0.4, 0.1], [1.0, 25.0, 8.0, 0.4, 1.2], layers

    return [
        build_model_row("logreg", 0.5),
        build_model_row("ga", 0.4),
        build_model_row("mlp", 0.5, 16, 8),
        build_model_row("blank", 0.0),
        build_model_row("", 0.1),
    ]


def _generate_forecasts(rng: Random, matches: list[tuple]) -> list[tuple]:
    home_win_ids = [
        match[0] for match in matches if None not in match[4:] and match[4] > match[5]
    ]
    rows = []
    for forecast_id in range(900):
        model_name = rng.choice(_FORECAST_MODEL_NAMES)
        match_id = _randomly_replace(
            rng,
            rng.choice(matches)[0],
            home_win_ids[0],
            home_win_ids[0],
            10**10,
            odds=0.4,
        )
        probs = [
            round(rng.random(), 1 if model_name == "MLP_v1" else 3) for _ in range(3)
        ]
        invalid_probs = (
            None,
            [],
            probs[:2],
            [*probs, 0.0],
            [None, 0.5, 0.5],
            [0.2, math.nan, 0.1],
            [0.1, 0.1, math.inf],
        )
        probability = _randomly_replace(
            rng, probs, *invalid_probs, [-0.0, 1.0, 0.0], [-3.0, 7.0, 0.3], odds=0.15
        )
        rows.append(
            (
                forecast_id,
                _randomly_replace(rng, datetime(2024, rng.choice([6, 7, 8]), 1)),
                model_name,
                rng.choice(home_win_ids) if model_name == "one-sided" else match_id,
                _randomly_replace(
                    rng,
                    rng.choice([0, 2] if model_name == "form_rule" else [0, 1, 2]),
                    None,
                    -1,
                    3,
                ),
                None if model_name == "form_rule" else probability,
            )
        )
    return rows


def _generate_trials(rng: Random) -> list[tuple]:
    score_fns = {
        1: lambda generation: round(rng.gauss(0.4 + generation / 2000, 0.02), 2),
        2: lambda _: 0.0,
        3: lambda _: rng.choice([None, math.nan]),
        4: lambda generation: generation / 400,
        5: lambda _: 0.5,
    }

    def maybe_inject_failure(accuracy: float | None) -> float | None:
        return _randomly_replace(rng, accuracy, None, math.nan, odds=0.3)

    return [
        (
            search_id,
            generation,
            candidate,
            rng.random(),
            200 + candidate,
            maybe_inject_failure(score_fn(generation)),
        )
        for search_id, score_fn in score_fns.items()
        for generation in sorted(rng.sample(range(1, 200), 90 if search_id == 1 else 8))
        for candidate in range(3)
    ]
