"""Label match records with their outcome and reshape them into appearances (one row per team per match)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.outcomes import match_outcome
from touchline.operators.lookup import LookupTable

SIDES = ("home", "away")
TEAM_PAIR_KEY = ["home_team_api_id", "away_team_api_id"]

# Chronological sort order: by date with nulls last, then by id to break ties.
MATCH_ORDER = ("match_date IS NULL", "match_date", "match_api_id")

IS_PLAYED = "home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL"


def all_matches(records: DataFrame) -> DataFrame:
    """Return all records keyed by `match_api_id`, with a `match_outcome` that is null for unplayed matches."""
    matches = records.withColumnRenamed("id", "match_api_id")
    return matches.withColumn(
        "match_outcome", match_outcome("home_team_goal", "away_team_goal")
    )


def played_matches(records: DataFrame) -> DataFrame:
    return all_matches(records.filter(IS_PLAYED))


def explode_appearances(matches: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each match into one row per team, keeping the match id, date and `passthrough_columns`."""
    return matches.selectExpr(
        "match_api_id",
        "match_date",
        *passthrough_columns,
        """stack(2,
             'home', home_team_api_id, away_team_api_id, home_team_goal, away_team_goal,
             'away', away_team_api_id, home_team_api_id, away_team_goal, home_team_goal
           ) AS (side, team_api_id, opponent_api_id, scored, conceded)""",
    )


def get_latest_appearances(appearances: DataFrame, limit: int) -> DataFrame:
    """Return each team's latest `limit` rows, ranked by `recency` (1 = latest). Spark pushes the limit below the shuffle."""
    latest_first = Window.partitionBy("team_api_id").orderBy(
        *(F.expr(sort_key).desc() for sort_key in MATCH_ORDER)
    )
    return appearances.withColumn("recency", F.row_number().over(latest_first)).filter(
        f"recency <= {limit}"
    )


def pivot_by_side(appearances: DataFrame, *columns: str) -> DataFrame:
    """Pivot appearances back to one row per match, with `home_<column>` and `away_<column>`."""
    agg_exprs = [
        F.expr(f"max(if(side = '{side}', {c}, NULL)) AS {side}_{c}")
        for side in SIDES
        for c in columns
    ]
    return appearances.groupBy("match_api_id").agg(*agg_exprs)


def with_both_teams(
    matches: DataFrame, team_lookup: LookupTable, how: str
) -> DataFrame:
    """Join a lookup keyed by `team_api_id` to the home and away teams, adding `home_<column>` and `away_<column>`."""
    for side in SIDES:
        side_lookup = team_lookup.renamed(
            {column: f"{side}_{column}" for column in team_lookup.table.columns}
        )
        matches = side_lookup.attach(matches, f"{side}_team_api_id", how)
    return matches


def select_team_names(teams: DataFrame) -> DataFrame:
    return teams.selectExpr("team_api_id", "team_long_name AS team")


def with_team_names(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Add `home_team` and `away_team`. The name is null for teams missing from `teams`."""
    return with_both_teams(matches, LookupTable.of(select_team_names(teams)), "left")
