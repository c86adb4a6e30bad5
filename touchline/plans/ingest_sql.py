"""SQL equivalents of the source data checks."""

from touchline.plans.inputs_sql import ASSESSMENTS

SOURCE_QUALITY_REPORT = f"""
WITH failures (table_name, check_name, failed_rows) AS (
    SELECT 'match_records', 'missing_goal', count(*) FROM match_records
    WHERE home_team_goal IS NULL OR away_team_goal IS NULL
    UNION ALL
    SELECT 'match_records', 'negative_goal', count(*) FROM match_records WHERE least(home_team_goal, away_team_goal) < 0
    UNION ALL
    SELECT 'match_records', 'missing_date', count(*) FROM match_records WHERE match_date IS NULL
    UNION ALL
    SELECT 'match_records', 'unlisted_team', count(*) FROM match_records
    WHERE home_team_api_id NOT IN (SELECT team_api_id FROM teams)
       OR away_team_api_id NOT IN (SELECT team_api_id FROM teams)
    UNION ALL
    SELECT 'match_records', 'unrated_team', count(*) FROM match_records
    WHERE home_team_api_id NOT IN (SELECT team_api_id FROM team_attributes)
       OR away_team_api_id NOT IN (SELECT team_api_id FROM team_attributes)
    UNION ALL
    SELECT 'match_records', 'repeated_game', count(*) FROM (
        FROM match_records WHERE match_date IS NOT NULL
        QUALIFY id > min(id) OVER (PARTITION BY match_date, home_team_api_id, away_team_api_id))
    UNION ALL
    SELECT 'teams', 'missing_name', count(*) FROM teams WHERE coalesce(team_long_name, '') = ''
    UNION ALL
    SELECT 'teams', 'shared_name', count(*) FROM teams
    SEMI JOIN teams other ON other.team_long_name = teams.team_long_name AND other.team_api_id != teams.team_api_id
    UNION ALL
    SELECT 'team_attributes', 'incomplete', count(*) FROM ({ASSESSMENTS}) WHERE strength IS NULL
    UNION ALL
    SELECT 'team_attributes', 'repeated_row', count(*)
    FROM (FROM team_attributes EXCEPT ALL SELECT DISTINCT * FROM team_attributes)
    UNION ALL
    SELECT 'team_attributes', 'unlisted_team', count(*) FROM team_attributes ANTI JOIN teams USING (team_api_id)),
sizes (table_name, table_rows) AS (
    SELECT 'match_records', count(*) FROM match_records
    UNION ALL SELECT 'teams', count(*) FROM teams
    UNION ALL SELECT 'team_attributes', count(*) FROM team_attributes)
SELECT * FROM failures JOIN sizes USING (table_name)"""

TEAM_NAMES = """
SELECT row_number() OVER (ORDER BY team_long_name NULLS FIRST) AS sort_position, team_long_name
FROM teams GROUP BY team_long_name"""
