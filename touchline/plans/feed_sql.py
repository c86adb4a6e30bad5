"""Reference SQL queries for the feed jobs."""

from touchline.plans.inputs_sql import FEATURES_WITH_FORM

_VALIDATED_MESSAGES = """
SELECT DISTINCT *,
       CASE WHEN match_id IS NULL THEN 'no_match_id'
            WHEN sent_at IS NULL THEN 'no_sent_at'
            WHEN withdrawn IS NOT TRUE THEN
                CASE WHEN home_team_api_id IS NULL OR away_team_api_id IS NULL THEN 'no_team'
                     WHEN home_team_api_id = away_team_api_id THEN 'same_team'
                     WHEN least(home_team_goal, away_team_goal) < 0 THEN 'negative_goal' END END AS reason
FROM match_updates"""

MATCH_UPDATE_QUARANTINE = f"""
SELECT update_id, match_id, sent_at, reason FROM ({_VALIDATED_MESSAGES}) WHERE reason IS NOT NULL"""

CURRENT_MESSAGES = f"""
SELECT match_id, count(*) OVER (PARTITION BY match_id) AS message_count, update_id, sent_at, match_date,
       home_team_api_id, away_team_api_id, home_team_goal, away_team_goal, withdrawn IS TRUE AS withdrawn
FROM ({_VALIDATED_MESSAGES}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY sent_at DESC, update_id DESC) = 1"""

MATCH_UPSERT = f"""
WITH messages AS ({CURRENT_MESSAGES})
SELECT *, 'kept' AS row_status, NULL::BIGINT AS update_id FROM match_records ANTI JOIN messages ON match_id = id
UNION ALL
SELECT match_id, match_date, home_team_api_id, away_team_api_id, home_team_goal, away_team_goal,
       if(match_id IN (SELECT id FROM match_records), 'updated', 'inserted'), update_id
FROM messages WHERE NOT withdrawn"""

FEATURE_REFRESH = f"""
WITH merged_records AS (SELECT * EXCLUDE (row_status, update_id) FROM ({MATCH_UPSERT}))
SELECT match_api_id,
       CASE WHEN stale.match_outcome IS NULL THEN 'added'
            WHEN fresh.match_outcome IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       fresh.match_date, fresh.rating_difference, fresh.h2h_home_win_rate, fresh.recent_goal_diff, fresh.match_outcome
FROM ({FEATURES_WITH_FORM}) stale
FULL JOIN ({FEATURES_WITH_FORM.replace("match_records", "merged_records")}) fresh USING (match_api_id)
WHERE stale.match_outcome IS DISTINCT FROM fresh.match_outcome
   OR stale.match_date IS DISTINCT FROM fresh.match_date
   OR abs(stale.rating_difference - fresh.rating_difference) > 1e-9
   OR abs(stale.h2h_home_win_rate - fresh.h2h_home_win_rate) > 1e-9
   OR abs(stale.recent_goal_diff - fresh.recent_goal_diff) > 1e-9"""
