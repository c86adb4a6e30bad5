"""Match outcome codes and the column expressions derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome codes, with their display names, probability columns and count columns in code order.
AWAY_WIN, DRAW, HOME_WIN = OUTCOMES = (0, 1, 2)
OUTCOME_NAMES = ("AWAY WIN", "DRAW", "HOME WIN")
PROBABILITY_COLUMNS = ("p_away", "p_draw", "p_home")
OUTCOME_COUNT_COLUMNS = ("away_wins", "draws", "home_wins")

POINTS_FOR_WIN, POINTS_FOR_DRAW = 3, 1


def match_outcome(home_goals: str, away_goals: str) -> Column:
    """Return the outcome code for a score, or null if either goal count is null."""
    return F.expr(f"""CASE WHEN {home_goals} > {away_goals} THEN {HOME_WIN}
                 WHEN {home_goals} = {away_goals} THEN {DRAW}
                 WHEN {home_goals} < {away_goals} THEN {AWAY_WIN} END""")


def outcome_name(outcome_col: str) -> Column:
    cases = " ".join(
        f"WHEN {outcome} THEN '{name}'"
        for outcome, name in zip(OUTCOMES, OUTCOME_NAMES)
    )
    return F.expr(f"CASE {outcome_col} {cases} END")


def home_win(outcome_col: str) -> Column:
    """Return 1 for a home win and 0 otherwise, including for unplayed matches."""
    return F.expr(f"int({outcome_col} <=> {HOME_WIN})")


def league_points(goals_for: str, goals_against: str) -> Column:
    return F.expr(
        f"""CASE WHEN {goals_for} > {goals_against} THEN {POINTS_FOR_WIN}
                 WHEN {goals_for} = {goals_against} THEN {POINTS_FOR_DRAW} ELSE 0 END"""
    )


def outcome_counts(outcome_col: str) -> list[Column]:
    """Return one count aggregate per outcome, aliased to the names in `OUTCOME_COUNT_COLUMNS`."""
    return [
        F.expr(f"count_if({outcome_col} = {outcome}) AS {name}")
        for outcome, name in zip(OUTCOMES, OUTCOME_COUNT_COLUMNS)
    ]


def most_likely_outcome() -> Column:
    """Return the outcome code with the highest probability, breaking ties by lowest code."""
    return F.expr(f"""CASE WHEN p_away >= p_draw AND p_away >= p_home THEN {AWAY_WIN}
                 WHEN p_draw >= p_home THEN {DRAW}
                 WHEN p_home IS NOT NULL THEN {HOME_WIN} END""")


def log_loss(outcome_col: str) -> Column:
    """Return the negative log of the probability predicted for the actual outcome."""
    cases = " ".join(
        f"WHEN {outcome} THEN {column}"
        for outcome, column in zip(OUTCOMES, PROBABILITY_COLUMNS)
    )
    # Clamp probabilities that underflowed to 0 so they give a large loss; ln(0) is null and would be ignored in a mean.
    return F.expr(f"-ln(greatest(CASE {outcome_col} {cases} END, 4.9E-324D))")
