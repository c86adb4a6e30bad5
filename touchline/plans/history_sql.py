"""SQL equivalents of the history jobs."""

from touchline.plans.inputs_sql import (
    ASSESSMENTS,
    FEATURES_WITH_FORM,
    ORDER_BY_MATCH_TIME,
    MATCHES,
    OUTCOME_NAMES,
    PLAYED_MATCHES,
    appearances,
)

_LAST_TEN_WINDOW = f"WINDOW last_ten AS (PARTITION BY team_api_id {ORDER_BY_MATCH_TIME} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"

LABELLED_MATCHES = f"""
SELECT match_api_id, row_number() OVER ({ORDER_BY_MATCH_TIME}) AS match_no, match_date,
       (SELECT team_long_name FROM teams WHERE team_api_id = home_team_api_id) AS home_team,
       (SELECT team_long_name FROM teams WHERE team_api_id = away_team_api_id) AS away_team,
       home_team_goal, away_team_goal, match_outcome, {OUTCOME_NAMES}[match_outcome + 1] AS outcome_name,
       (match_outcome = 2)::INT AS home_win
FROM ({PLAYED_MATCHES})"""

TEAM_APPEARANCES = f"""
SELECT *, row_number() OVER team AS appearance_no, lag(scored) OVER team AS previous_scored,
       lag(conceded) OVER team AS previous_conceded
FROM ({appearances(PLAYED_MATCHES)})
WINDOW team AS (PARTITION BY team_api_id {ORDER_BY_MATCH_TIME})"""

ROLLING_GOAL_STATS = f"""
SELECT match_api_id, side, team_api_id,
       coalesce(avg(scored::DOUBLE) OVER last_ten, 0) AS scored_10match_mean,
       coalesce(avg(conceded::DOUBLE) OVER last_ten, 0) AS conceded_10match_mean,
       coalesce(sum(scored::DOUBLE) OVER last_ten, 0) AS scored_10match_sum,
       coalesce(sum(conceded::DOUBLE) OVER last_ten, 0) AS conceded_10match_sum
FROM ({appearances(MATCHES)})
{_LAST_TEN_WINDOW}"""

HEAD_TO_HEAD_RATE = f"""
SELECT *, if(earlier_meetings = 0, 0, earlier_home_wins / earlier_meetings) AS h2h_home_win_rate
FROM (
    SELECT match_api_id, home_team_api_id || '_' || away_team_api_id AS h2h_key,
           count(*) OVER earlier AS earlier_meetings,
           count(*) FILTER (match_outcome = 2) OVER earlier AS earlier_home_wins
    FROM ({PLAYED_MATCHES})
    WINDOW earlier AS (PARTITION BY home_team_api_id, away_team_api_id {ORDER_BY_MATCH_TIME}
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

RECENT_GOAL_DIFF = f"""
WITH means AS (
    SELECT match_api_id, side, coalesce(avg(scored::DOUBLE) OVER last_ten, 0) AS goals_for,
           coalesce(avg(conceded::DOUBLE) OVER last_ten, 0) AS goals_against
    FROM ({appearances(PLAYED_MATCHES)})
    {_LAST_TEN_WINDOW})
SELECT match_api_id, host.goals_for AS home_avg_scored, host.goals_against AS home_avg_conceded,
       visitor.goals_for AS away_avg_scored, visitor.goals_against AS away_avg_conceded,
       (host.goals_for - host.goals_against) - (visitor.goals_for - visitor.goals_against) AS recent_goal_diff
FROM (FROM means WHERE side = 'home') host JOIN (FROM means WHERE side = 'away') visitor USING (match_api_id)"""

RECENT_FORM_DIFFERENCE = f"SELECT match_api_id, home_points, away_points, form_difference FROM ({FEATURES_WITH_FORM})"

TEAM_STRENGTH = f"""
SELECT team_api_id, count(*) AS assessments, count(strength) AS complete_assessments,
       avg(strength::DOUBLE) AS team_strength_rating
FROM ({ASSESSMENTS}) GROUP BY team_api_id"""

RATING_DIFFERENCE_AS_OF = f"""
WITH assessments AS ({ASSESSMENTS})
SELECT *, coalesce(home_rating - away_rating, 0) AS rating_difference
FROM (
    SELECT match_api_id,
           (SELECT avg(strength::DOUBLE) FROM assessments
            WHERE team_api_id = home_team_api_id AND rated_on < match_date) AS home_rating,
           (SELECT avg(strength::DOUBLE) FROM assessments
            WHERE team_api_id = away_team_api_id AND rated_on < match_date) AS away_rating
    FROM ({PLAYED_MATCHES}))"""
