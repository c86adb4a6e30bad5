"""Reference SQL queries for the cohort jobs."""

from touchline.plans.evaluation_sql import summary_metrics
from touchline.plans.features_sql import MATCH_FEATURES
from touchline.plans.history_sql import LABELLED_MATCHES
from touchline.plans.inputs_sql import SCORED_FORECASTS, rounded_per_mille

_MEMBERSHIP = f"""
SELECT DISTINCT cohort_name, match_api_id
FROM (SELECT cohort_name, unnest(target_teams) AS name FROM cohorts)
JOIN (SELECT match_api_id, unnest([home_team, away_team]) AS name FROM ({LABELLED_MATCHES})) USING (name)"""


def _normalize_name(column: str) -> str:
    return f"translate(trim({column}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


COHORT_NAME_CHECK = f"""
SELECT cohort_name, entry_no::INT AS entry_no, team_name, count(*) FILTER (team_long_name = team_name) AS exact_teams,
       count(*) FILTER (team_long_name != team_name) AS near_teams,
       CASE WHEN exact_teams = 1 THEN 'ok' WHEN exact_teams > 1 THEN 'ambiguous'
            WHEN near_teams > 0 THEN 'misspelt' ELSE 'unknown' END AS status
FROM (SELECT cohort_name, generate_subscripts(target_teams, 1) AS entry_no, unnest(target_teams) AS team_name
      FROM cohorts)
LEFT JOIN teams ON {_normalize_name("team_long_name")} = {_normalize_name("team_name")}
GROUP BY cohort_name, entry_no, team_name"""

COHORT_MATCHES = f"SELECT * EXCLUDE (match_date) FROM ({_MEMBERSHIP}) JOIN ({MATCH_FEATURES}) USING (match_api_id)"

COHORT_SUMMARY = f"""
WITH counts AS (
    SELECT cohort_name, count(*) AS total, count(*) FILTER (match_outcome = 0) AS away_wins,
           count(*) FILTER (match_outcome = 1) AS draws, count(*) FILTER (match_outcome = 2) AS home_wins
    FROM ({COHORT_MATCHES}) GROUP BY cohort_name)
SELECT cohort_name,
       coalesce(if(len(listed) = 2, listed[1] || ' vs ' || listed[2], array_to_string(listed, ', ')), '')
       AS teams_label,
       coalesce(total, 0) AS match_count, match_count < 100 AS is_small,
       {rounded_per_mille("away_wins", "total")} / 10 AS away_percent,
       {rounded_per_mille("draws", "total")} / 10 AS draw_percent,
       {rounded_per_mille("home_wins", "total")} / 10 AS home_percent
FROM (SELECT cohort_name, list_filter(target_teams, lambda name: name IS NOT NULL) AS listed FROM cohorts)
LEFT JOIN counts USING (cohort_name)"""

COHORT_FORECAST_QUALITY = "SELECT *, forecast_count < 100 AS is_small FROM ({})".format(
    summary_metrics(
        f"FROM ({SCORED_FORECASTS}) JOIN ({_MEMBERSHIP}) USING (match_api_id)",
        "cohort_name, model_name",
    )
)
