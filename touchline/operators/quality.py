"""Data quality checks on the source tables. Review the results before relying on a model trained on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.lookup import LookupTable
from touchline.operators.matches import TEAM_PAIR_KEY, IS_PLAYED, with_both_teams
from touchline.sources.schemas import ATTRIBUTES


def run_quality_checks(
    match_records: DataFrame, teams: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return the number of failing rows per table and check. Each table is aggregated once."""
    listed_teams = teams.selectExpr("team_api_id", "true AS listed")
    rated_teams = attributes.selectExpr("team_api_id", "true AS rated").distinct()
    known_teams = LookupTable.of(listed_teams.join(rated_teams, "team_api_id", "full"))
    return (
        _check_matches(match_records, known_teams)
        .unionByName(_check_teams(teams))
        .unionByName(_check_attributes(attributes, known_teams))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact row, null and distinct counts."""
    counts = df.selectExpr(
        "count(*) AS row_count",
        *(f"count_if({c} IS NULL) AS nulls_{c}" for c in df.columns),
        *(f"count(DISTINCT {c}) AS values_{c}" for c in df.columns),
    )
    stack_args = ", ".join(
        f"'{c}', row_count, nulls_{c}, values_{c}" for c in df.columns
    )
    return counts.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, row_count, null_count, distinct_count)"
    )


def _check_matches(match_records: DataFrame, known_teams: LookupTable) -> DataFrame:
    match_counts = match_records.groupBy("match_date", *TEAM_PAIR_KEY).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if(NOT ({IS_PLAYED})) AS unscored"),
        F.expr("count_if(home_team_goal < 0 OR away_team_goal < 0) AS negative"),
    )
    return _summarize_failures(
        "match_records",
        with_both_teams(match_counts, known_teams, "left"),
        missing_goal="unscored",
        negative_goal="negative",
        missing_date="if(match_date IS NULL, row_count, 0)",
        unlisted_team="if(home_listed AND away_listed, 0, row_count)",
        unrated_team="if(home_rated AND away_rated, 0, row_count)",
        repeated_game="if(match_date IS NULL, 0, row_count - 1)",
    )


def _check_teams(teams: DataFrame) -> DataFrame:
    return _summarize_failures(
        "teams",
        teams.groupBy("team_long_name").agg(F.expr("count(*) AS row_count")),
        missing_name="if(team_long_name != '', 0, row_count)",
        shared_name="if(team_long_name IS NOT NULL AND row_count > 1, row_count, 0)",
    )


def _check_attributes(attributes: DataFrame, known_teams: LookupTable) -> DataFrame:
    assessment_counts = attributes.groupBy(*attributes.columns).agg(
        F.expr("count(*) AS row_count")
    )
    has_null_attribute = " OR ".join(f"{attribute} IS NULL" for attribute in ATTRIBUTES)
    return _summarize_failures(
        "team_attributes",
        known_teams.attach(assessment_counts, "team_api_id", "left"),
        incomplete=f"if({has_null_attribute}, row_count, 0)",
        repeated_row="row_count - 1",
        unlisted_team="if(listed, 0, row_count)",
    )


def _summarize_failures(
    table_name: str, group_counts: DataFrame, **failure_count_exprs: str
) -> DataFrame:
    """Sum each check's failure count over pre-aggregated groups, each representing `row_count` source rows."""
    totals = group_counts.selectExpr(
        "coalesce(sum(row_count), 0) AS table_rows",
        *(
            f"coalesce(sum({expr}), 0) AS {check}"
            for check, expr in failure_count_exprs.items()
        ),
    )
    checks = totals.unpivot(
        "table_rows", list(failure_count_exprs), "check_name", "failed_rows"
    )
    return checks.selectExpr(
        f"'{table_name}' AS table_name", "check_name", "failed_rows", "table_rows"
    )
