"""SQL equivalents of the prediction jobs."""

from touchline.plans.inputs_sql import (
    FEATURES_WITH_FORM,
    ORDER_BY_MATCH_TIME,
    OUTCOME_NAMES,
    POINTS,
    RATED_MATCHES,
    appearances,
    with_probabilities,
)

_VALIDATED_SCENARIOS = """
SELECT DISTINCT ON (scenario_id) *,
       CASE WHEN len(list_filter(
                [home_advantage::DOUBLE, rating_difference, form_difference, h2h_home_win_rate, recent_goal_diff],
                lambda x: NOT isnan(x))) < 5 THEN 'missing_value'
            WHEN home_advantage != 1 OR abs(rating_difference) > 20 OR abs(form_difference) > 15
              OR h2h_home_win_rate NOT BETWEEN 0 AND 1 OR abs(recent_goal_diff) > 2 THEN 'out_of_range' END AS fault
FROM scenarios"""

SCORED_SCENARIOS = with_probabilities(
    f"FROM ({_VALIDATED_SCENARIOS}) WHERE fault IS NULL"
)

WHAT_IF_SCORING = f"""
SELECT scenario_id, asked.model_name,
       if(asked.model_name IN (SELECT model_name FROM saved_models), coalesce(asked.fault, 'ok'), 'unknown_model')
       AS status,
       p_away, p_draw, p_home, predicted_outcome
FROM ({_VALIDATED_SCENARIOS}) asked LEFT JOIN ({SCORED_SCENARIOS}) USING (scenario_id)"""

_SCENARIOS_FOR_GLOBAL_MODELS = f"""
SELECT * EXCLUDE (model_name), unnest(['logreg', 'mlp', 'ga']) AS model_name
FROM ({_VALIDATED_SCENARIOS}) WHERE fault IS NULL"""

WHAT_IF_PROBABILITY_ROWS = f"""
SELECT scenario_id, model_name, outcome_name, probability, outcome_name = predicted_outcome AS is_most_likely,
       count(DISTINCT prediction) OVER (PARTITION BY scenario_id) = 1 AS models_agree
FROM (
    SELECT *, unnest({OUTCOME_NAMES}) AS outcome_name, unnest([p_away, p_draw, p_home]) AS probability
    FROM ({with_probabilities(_SCENARIOS_FOR_GLOBAL_MODELS)}))"""

_MATCHES_FOR_ALL_MODELS = f"""
SELECT *, unnest((SELECT list(model_name) FROM saved_models)) AS model_name FROM ({FEATURES_WITH_FORM})"""

SCORE_MATCH_HISTORY = f"""
SELECT model_name, match_api_id, match_outcome, p_away, p_draw, p_home, prediction
FROM ({with_probabilities(_MATCHES_FOR_ALL_MODELS)})"""

_UPCOMING_FEATURES = f"""
WITH rated AS (SELECT *, row_number() OVER ({ORDER_BY_MATCH_TIME}) AS match_no FROM ({RATED_MATCHES})),
sides AS (FROM ({appearances("FROM rated")}) JOIN (SELECT match_api_id, match_no, match_outcome FROM rated)
          USING (match_api_id)),
earlier AS (
    SELECT fixture.match_api_id, fixture.side, played.scored, played.conceded,
           row_number() OVER (PARTITION BY fixture.match_api_id, fixture.side ORDER BY played.match_no DESC) AS recency
    FROM sides fixture JOIN sides played USING (team_api_id)
    WHERE fixture.match_outcome IS NULL AND played.match_outcome IS NOT NULL AND played.match_no < fixture.match_no),
form AS (
    SELECT match_api_id, side, avg(scored::DOUBLE - conceded) AS margin, sum({POINTS}) FILTER (recency <= 5) AS points
    FROM earlier WHERE recency <= 10 GROUP BY match_api_id, side)
SELECT fixture.*, 'logreg' AS model_name,
       (coalesce(host.points, 0) - coalesce(visitor.points, 0))::DOUBLE AS form_difference,
       coalesce((SELECT avg((met.match_outcome = 2)::DOUBLE) FROM rated met
                 WHERE met.home_team_api_id = fixture.home_team_api_id
                   AND met.away_team_api_id = fixture.away_team_api_id AND met.match_no < fixture.match_no), 0)
       AS h2h_home_win_rate,
       coalesce(host.margin, 0) - coalesce(visitor.margin, 0) AS recent_goal_diff
FROM rated fixture
LEFT JOIN (FROM form WHERE side = 'home') host USING (match_api_id)
LEFT JOIN (FROM form WHERE side = 'away') visitor USING (match_api_id)
WHERE match_outcome IS NULL"""

UPCOMING_MATCH_PREDICTIONS = f"""
SELECT match_api_id, match_date, home_team, away_team, rating_difference, form_difference, h2h_home_win_rate,
       recent_goal_diff, p_away, p_draw, p_home, predicted_outcome
FROM ({with_probabilities(_UPCOMING_FEATURES)})"""
