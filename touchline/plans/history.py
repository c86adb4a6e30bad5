"""Match and team history jobs that expose each intermediate feature as a separate table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.outcomes import home_win, outcome_name
from touchline.operators import history
from touchline.operators.adjusted_strength import compute_adjusted_ratings
from touchline.operators.matches import (
    MATCH_ORDER,
    all_matches,
    explode_appearances,
    pivot_by_side,
    with_team_names,
)
from touchline.operators.ratings import compute_pre_match_ratings, compute_team_ratings
from touchline.operators.sequences import OrderedGroups
from touchline.plans import inputs
from touchline.scratch import tidy
from touchline.sources.tables import read_table


def labelled_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played matches with a chronological row number, team names and outcome labels."""
    numbered_df = (
        OrderedGroups.of(inputs.load_played_matches(spark, data_dir), [], MATCH_ORDER)
        .numbered("match_no")
        .rows
    )
    return with_team_names(numbered_df, read_table(spark, data_dir, "teams")).select(
        "match_api_id",
        "match_no",
        "match_date",
        "home_team",
        "away_team",
        "home_team_goal",
        "away_team_goal",
        "match_outcome",
        outcome_name("match_outcome").alias("outcome_name"),
        home_win("match_outcome").alias("home_win"),
    )


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each played match into one row per team, with an appearance number and goals lagged by one match."""
    return history.with_previous_goals(
        explode_appearances(inputs.load_played_matches(spark, data_dir))
    ).select(
        "match_api_id",
        "side",
        "match_date",
        "team_api_id",
        "opponent_api_id",
        "scored",
        "conceded",
        "appearance_no",
        "previous_scored",
        "previous_conceded",
    )


def rolling_goal_stats(
    spark: SparkSession,
    data_dir: str,
    statistics: Sequence[str] = ("scored", "conceded"),
    length: int = history.GOAL_FORM_MATCHES,
    aggregates: Sequence[str] = ("mean", "sum"),
) -> DataFrame:
    """Compute rolling goal aggregates over each team's previous `length` matches.

    Matches with a null score count towards the window size but do not contribute to the aggregates.
    """
    appearances_df = explode_appearances(
        all_matches(read_table(spark, data_dir, "match_records"))
    )
    rolling_df = history.with_rolling_stats(
        appearances_df, statistics, length, aggregates
    )
    return rolling_df.drop("match_date", "opponent_api_id", "scored", "conceded")


def head_to_head_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each played match, compute the home win rate over prior matches with the same home and away teams."""
    return history.with_head_to_head(
        history.with_head_to_head_increments(
            inputs.load_played_matches(spark, data_dir)
        )
    ).selectExpr(
        "match_api_id",
        "concat_ws('_', home_team_api_id, away_team_api_id) AS h2h_key",
        "earlier_meetings",
        "earlier_home_wins",
        "h2h_home_win_rate",
    )


def recent_goal_diff(
    spark: SparkSession, data_dir: str, length: int = history.GOAL_FORM_MATCHES
) -> DataFrame:
    """For each played match, compare the teams' mean goal differences over their previous `length` matches."""
    goal_columns = ("scored", "conceded")
    rolling_df = history.with_rolling_stats(
        explode_appearances(inputs.load_played_matches(spark, data_dir)),
        goal_columns,
        length,
    )
    means_df = rolling_df.withColumnsRenamed(
        {f"{column}_{length}match_mean": f"avg_{column}" for column in goal_columns}
    )
    return pivot_by_side(means_df, "avg_scored", "avg_conceded").selectExpr(
        "*",
        "(home_avg_scored - home_avg_conceded) - (away_avg_scored - away_avg_conceded) AS recent_goal_diff",
    )


def recent_form_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each match in the feature table, compute home minus away points over each team's previous five matches."""
    points_df = pivot_by_side(
        history.with_form(
            explode_appearances(inputs.load_rated_matches(spark, data_dir))
        ),
        "points",
    )
    return points_df.selectExpr(
        "*", "double(home_points - away_points) AS form_difference"
    )


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rating as the mean total score of its complete tactics assessments."""
    return compute_team_ratings(read_table(spark, data_dir, "team_attributes")).drop(
        "total_strength", "last_rated_on"
    )


def rating_difference_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time team ratings for each played match, using only prior assessments to avoid data leakage."""
    return compute_pre_match_ratings(
        inputs.load_played_matches(spark, data_dir),
        read_table(spark, data_dir, "team_attributes"),
    )


@tidy
def opponent_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every team that has played by its goal margins, adjusted for opponent strength and home advantage."""
    return compute_adjusted_ratings(inputs.load_played_matches(spark, data_dir))
