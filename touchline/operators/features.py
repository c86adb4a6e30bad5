"""Compute the five match features and determine which matches are eligible for them.

Two features are differences of means. They are subtracted as fractions, so that 0.3 - 0.1 is the same double as 0.2.
Equivalent matches then get identical scores and tie on an ROC curve instead of being ranked by rounding error.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.draws import FORM_NOISE, SEED, deterministic_uniform
from touchline.operators.history import GOAL_FORM_MATCHES, with_history
from touchline.operators.lookup import LookupTable
from touchline.operators.matches import (
    TEAM_PAIR_KEY,
    select_team_names,
    with_both_teams,
)
from touchline.operators.ratings import compute_team_ratings
from touchline.scratch import materialize
from touchline.sources.schemas import FEATURES, TABLE_SCHEMAS

FEATURE_TABLE_COLUMNS = TABLE_SCHEMAS["match_features"].names

# The points difference between five wins and five losses.
MAX_FORM_DIFFERENCE = 15.0

# Common denominator of all possible mean goal margins.
_MARGIN_DENOMINATOR = math.lcm(*range(1, GOAL_FORM_MATCHES + 1))

_RATING_DIFFERENCE = """coalesce(
    try_divide(home_total * away_count - away_total * home_count, home_count * away_count), 0D
) AS rating_difference"""


def build_team_profiles(
    attributes: DataFrame, teams: DataFrame | None = None
) -> LookupTable:
    """Build a lookup of each rated team's rating (`total` / `count`) and name (`team`). Names are null without `teams`."""
    ratings = compute_team_ratings(attributes).selectExpr(
        "team_api_id",
        "double(total_strength) AS total",
        "double(complete_assessments) AS count",
    )
    if teams is None:
        return LookupTable.of(ratings.selectExpr("*", "string(NULL) AS team"))
    return LookupTable.of(ratings.join(select_team_names(teams), "team_api_id", "left"))


def join_team_ratings(matches: DataFrame, profiles: LookupTable) -> DataFrame:
    """Add team names and `rating_difference`. Matches with an unrated team are excluded from features and history."""
    joined = with_both_teams(matches, profiles, "inner")
    rated_matches = joined.selectExpr(
        *matches.columns, "home_team", "away_team", _RATING_DIFFERENCE
    )
    # The result is read more than once: a broadcast join is cheaper to recompute, a shuffle join to materialize.
    return rated_matches if profiles.is_small else materialize(rated_matches)


def with_features(rated_matches: DataFrame, has_unplayed: bool = False) -> DataFrame:
    """Add the five features to rated matches. `form_difference` is the difference in recent points.

    If `has_unplayed` is set, matches without a score also get features but do not count toward history.
    """
    return with_differences(with_history(rated_matches, has_unplayed))


def build_match_features(matches: DataFrame, profiles: LookupTable) -> DataFrame:
    """Build features for played matches. Equivalent to `join_team_ratings` followed by `with_features`.

    Profiles that are too large to broadcast are joined during the history step, when matches are already partitioned
    by team. This avoids two shuffles and a materialized copy of the matches.
    """
    if profiles.is_small:
        return with_features(join_team_ratings(matches, profiles))
    team_ids = matches.select(
        F.explode(F.array(*TEAM_PAIR_KEY)).alias("team_api_id")
    ).distinct()
    unrated = LookupTable.of(
        team_ids.join(profiles.table.hint("merge"), "team_api_id", "left_anti")
    )
    rated_matches = unrated.rereadable(
        with_both_teams(matches.dropna(subset=TEAM_PAIR_KEY), unrated, "left_anti")
    )
    enriched = with_history(rated_matches, per_team=profiles.table).selectExpr(
        "*", _RATING_DIFFERENCE
    )
    return with_differences(
        enriched.drop("home_total", "home_count", "away_total", "away_count")
    )


def with_differences(matches: DataFrame) -> DataFrame:
    """Add `home_advantage` and the home-minus-away differences in recent points and goal margin."""
    return matches.selectExpr(
        "*",
        "1 AS home_advantage",
        "double(home_points - away_points) AS form_difference",
        f"rint((home_margin - away_margin) * {_MARGIN_DENOMINATOR}) / {_MARGIN_DENOMINATOR} AS recent_goal_diff",
    )


def with_placeholder_form(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Set `form_difference` to uniform noise over its range. The value for each match is deterministic across runs."""
    noise = (
        deterministic_uniform(FORM_NOISE, "match_api_id", seed=seed)
        * (2 * MAX_FORM_DIFFERENCE)
        - MAX_FORM_DIFFERENCE
    )
    return features.withColumn("form_difference", noise)


def drop_incomplete(features: DataFrame) -> DataFrame:
    """Drop rows with a missing feature or outcome. These only occur in tables created or edited externally."""
    return features.dropna(subset=[*FEATURES, "match_outcome"])


def with_drop_reason(matches: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add the `reason` a match is excluded from the feature table, or null if it is included."""
    rated_teams = LookupTable.of(
        attributes.selectExpr("team_api_id", "true AS rated").distinct()
    )
    reason = """CASE WHEN home_team_goal IS NULL AND away_team_goal IS NULL THEN 'no_score'
                     WHEN home_team_goal IS NULL OR away_team_goal IS NULL THEN 'half_score'
                     WHEN home_rated IS NULL AND away_rated IS NULL THEN 'both_unrated'
                     WHEN home_rated IS NULL THEN 'home_unrated'
                     WHEN away_rated IS NULL THEN 'away_unrated' END"""
    return with_both_teams(matches, rated_teams, "left").withColumn(
        "reason", F.expr(reason)
    )
