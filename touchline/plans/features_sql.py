"""Reference SQL queries for the feature jobs."""

from touchline.plans.inputs_sql import (
    FEATURES_WITH_FORM,
    FEATURES_WITH_PLACEHOLDER,
    ORDER_BY_MATCH_TIME,
    SEASON,
    rounded_per_mille,
)
from touchline.sources.schemas import FEATURES

MATCH_FEATURES = f"""
SELECT match_api_id, match_date, home_team, away_team, home_advantage, rating_difference, form_difference,
       h2h_home_win_rate, recent_goal_diff, match_outcome
FROM ({FEATURES_WITH_PLACEHOLDER})"""

FEATURE_PREVIEW = f"""
SELECT (row_number() OVER ({ORDER_BY_MATCH_TIME}))::INT AS row_no, * FROM ({MATCH_FEATURES}) QUALIFY row_no <= 5"""

DROPPED_MATCHES = f"""
SELECT id AS match_api_id, home_team_api_id, away_team_api_id,
       CASE WHEN coalesce(home_team_goal, away_team_goal) IS NULL THEN 'no_score'
            WHEN home_team_goal IS NULL OR away_team_goal IS NULL THEN 'half_score'
            WHEN home_team_api_id IN (SELECT team_api_id FROM team_attributes) THEN 'away_unrated'
            WHEN away_team_api_id IN (SELECT team_api_id FROM team_attributes) THEN 'home_unrated'
            ELSE 'both_unrated' END AS reason
FROM match_records ANTI JOIN ({FEATURES_WITH_FORM}) kept ON kept.match_api_id = id"""

CLASS_DISTRIBUTION = f"""
WITH counts AS (
    SELECT match_outcome, count(*) AS match_count, sum(count(*)) OVER () AS total
    FROM ({FEATURES_WITH_FORM}) GROUP BY match_outcome)
SELECT match_outcome, match_count, match_count / total AS outcome_share,
       printf('%.1f%%', {rounded_per_mille("match_count", "total")} / 10) AS percent_text,
       (row_number() OVER (ORDER BY match_count DESC, match_outcome))::INT AS frequency_rank
FROM counts"""

FEATURE_DRIFT = f"WITH features AS ({FEATURES_WITH_FORM})\n" + "\nUNION ALL\n".join(
    f"""SELECT {SEASON} AS season, '{feature}' AS feature_name, count(*) AS match_count,
               (avg({feature}) - feature_mean[{index}]) / feature_scale[{index}] AS mean_shift,
               stddev_pop({feature}) / feature_scale[{index}] AS spread_ratio
        FROM (SELECT *, 'logreg' AS model_name FROM features) JOIN saved_models USING (model_name)
        GROUP BY season, feature_mean, feature_scale"""
    for index, feature in enumerate(FEATURES, start=1)
)
