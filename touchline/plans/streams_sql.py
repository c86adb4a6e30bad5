"""Batch SQL equivalents of the streaming jobs' final output tables."""

from touchline.plans.features_sql import MATCH_FEATURES
from touchline.plans.feed_sql import CURRENT_MESSAGES
from touchline.plans.history_sql import TEAM_APPEARANCES
from touchline.plans.inputs_sql import (
    ASSESSMENTS,
    SCORED_FORECASTS,
    PLAYED_MATCHES,
    POINTS,
)
from touchline.plans.predictions_sql import SCORED_SCENARIOS

STREAM_MATCH_UPSERT = CURRENT_MESSAGES

STREAM_MATCH_FEATURES = MATCH_FEATURES

STREAM_TEAM_FORM = f"""
SELECT team_api_id, count(*) AS match_count, arg_max(match_api_id, appearance_no) AS last_match_id,
       avg(scored::DOUBLE) FILTER (later_matches < 10) AS avg_scored,
       avg(conceded::DOUBLE) FILTER (later_matches < 10) AS avg_conceded,
       (sum({POINTS}) FILTER (later_matches < 5))::INT AS form_points
FROM (SELECT *, count(*) OVER (PARTITION BY team_api_id) - appearance_no AS later_matches FROM ({TEAM_APPEARANCES}))
GROUP BY team_api_id"""

STREAM_HEAD_TO_HEAD = f"""
SELECT home_team_api_id, away_team_api_id, count(*) AS meetings, count(*) FILTER (match_outcome = 2) AS home_wins,
       count(*) FILTER (match_outcome = 1) AS draws, count(*) FILTER (match_outcome = 0) AS away_wins,
       home_wins / meetings AS h2h_home_win_rate, max(match_date) AS last_match_date
FROM ({PLAYED_MATCHES}) GROUP BY home_team_api_id, away_team_api_id"""

STREAM_TEAM_STRENGTH = f"""
SELECT team_api_id, team_long_name, count(*) AS assessments, avg(strength::DOUBLE) AS team_strength_rating,
       max(rated_on) AS last_rated_on
FROM ({ASSESSMENTS}) LEFT JOIN teams USING (team_api_id) GROUP BY team_api_id, team_long_name"""

STREAM_WHAT_IF_SCORING = f"""
SELECT coalesce(strftime(requested_at, '%Y-%m-%d'), 'unknown') AS request_day, model_name, count(*) AS request_count,
       count(*) FILTER (prediction = 0) AS away_wins, count(*) FILTER (prediction = 1) AS draws,
       count(*) FILTER (prediction = 2) AS home_wins, avg(p_home) AS mean_p_home
FROM ({SCORED_SCENARIOS}) GROUP BY request_day, model_name"""

STREAM_FORECAST_ACCURACY = f"""
SELECT model_name, coalesce(strftime(match_date, '%Y-%m'), 'unknown') AS match_month, count(*) AS forecast_count,
       count(*) FILTER (prediction = match_outcome) AS correct_count, correct_count / forecast_count AS accuracy,
       count(*) FILTER (match_outcome = 2) / forecast_count AS home_win_share
FROM ({SCORED_FORECASTS}) GROUP BY model_name, match_month"""
