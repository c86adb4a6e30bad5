"""Subqueries and SQL fragments shared by the other SQL modules."""

from touchline.functions.draws import FORM_NOISE, SEED

_UINT64_MODULUS = f"'{2**64}'::UHUGEINT"

# The five XXH64 prime constants.
_P1, _P2, _P3, _P4, _P5 = (
    f"'{prime}'::UHUGEINT"
    for prime in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)


def with_seeded_hash(matches_sql: str, salt: int) -> str:
    """Return SQL that adds `draw`, Spark's `xxhash64(SEED, salt, match_api_id)` as an unsigned integer.

    The hash is reimplemented here because DuckDB has no built-in equivalent.
    """

    def rotate_left(word: str, bits: int) -> str:
        return f"((({word}) << {bits}) % {_UINT64_MODULUS} | (({word}) >> {64 - bits}))"

    query = f"SELECT *, 42::UHUGEINT AS draw FROM ({matches_sql})"
    for value in (SEED, salt, "match_api_id"):
        word = f"(({value}::HUGEINT + {2**64}) % {2**64})::UHUGEINT"
        for step in (
            f"xor((draw + {_P5} + 8) % {_UINT64_MODULUS}, {rotate_left(f'{word} * {_P2} % {_UINT64_MODULUS}', 31)} * {_P1} % {_UINT64_MODULUS})",
            f"({rotate_left('draw', 27)} * {_P1} + {_P4}) % {_UINT64_MODULUS}",
            f"xor(draw, draw >> 33) * {_P2} % {_UINT64_MODULUS}",
            f"xor(draw, draw >> 29) * {_P3} % {_UINT64_MODULUS}",
            "xor(draw, draw >> 32)",
        ):
            query = f"SELECT * REPLACE ({step} AS draw) FROM ({query})"
    return query


def with_probabilities(requests_sql: str) -> str:
    """Return SQL that scores each feature row with the saved model in `model_name`, one layer per recursive step."""
    return f"""
WITH RECURSIVE requests AS MATERIALIZED (SELECT *, row_number() OVER () AS request_no FROM ({requests_sql})),
signals AS (
    SELECT request_no, model_name, 0 AS depth,
           list_transform(
               [home_advantage::DOUBLE, rating_difference, form_difference, h2h_home_win_rate, recent_goal_diff],
               lambda x, i: (x - feature_mean[i]) / feature_scale[i]) AS signal
    FROM requests JOIN saved_models USING (model_name)
    UNION ALL
    SELECT request_no, model_name, depth + 1,
           list_transform(list_transform(layers[depth + 1].weights, lambda w: list_dot_product(w, signal)),
                          lambda x, i: greatest(x + biases[depth + 1][i], if(depth + 1 < layer_count, 0, NULL)))
    FROM signals
    JOIN (SELECT *, len(layers) AS layer_count, list_transform(layers, lambda layer: layer.bias) AS biases
          FROM saved_models) USING (model_name)
    WHERE depth < layer_count),
odds AS (
    SELECT request_no, list_transform(signal, lambda x: exp(x - list_max(signal))) AS odds
    FROM signals QUALIFY depth = max(depth) OVER (PARTITION BY request_no))
SELECT requests.*, odds[1] / list_sum(odds) AS p_away, odds[2] / list_sum(odds) AS p_draw,
       odds[3] / list_sum(odds) AS p_home, list_position(odds, list_max(odds))::INT - 1 AS prediction,
       {OUTCOME_NAMES}[list_position(odds, list_max(odds))] AS predicted_outcome
FROM requests JOIN odds USING (request_no)"""


def rounded_per_mille(numerator: str, denominator: str) -> str:
    """Return a SQL expression for `1000 * numerator / denominator`, rounded half to even."""
    return f"""CASE WHEN 2000 * {numerator} % (4 * {denominator}) = {denominator} THEN 1000 * {numerator} // {denominator}
                    ELSE (2000 * {numerator} + {denominator}) // (2 * {denominator}) END"""


def appearances(matches_sql: str) -> str:
    return f"""
SELECT match_api_id, 'home' AS side, match_date, home_team_api_id AS team_api_id, away_team_api_id AS opponent_api_id,
       home_team_goal AS scored, away_team_goal AS conceded
FROM ({matches_sql})
UNION ALL
SELECT match_api_id, 'away', match_date, away_team_api_id, home_team_api_id, away_team_goal, home_team_goal
FROM ({matches_sql})"""


OUTCOME_NAMES = "['AWAY WIN', 'DRAW', 'HOME WIN']"

ORDER_BY_MATCH_TIME = "ORDER BY match_date NULLS LAST, match_api_id"

SEASON = "year(match_date - INTERVAL 6 MONTHS)::INT"

POINTS = "CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END"

MATCHES = """
SELECT id AS match_api_id, * EXCLUDE (id), sign(home_team_goal::BIGINT - away_team_goal)::INT + 1 AS match_outcome
FROM match_records"""

PLAYED_MATCHES = f"SELECT * FROM ({MATCHES}) WHERE match_outcome IS NOT NULL"

ASSESSMENTS = """
SELECT team_api_id, rated_on,
       buildupplayspeed::BIGINT + buildupplaypassing + chancecreationpassing + chancecreationcrossing
       + defenceaggression + defenceteamwidth AS strength
FROM team_attributes"""

RATED_MATCHES = f"""
WITH profiles AS (
    SELECT team_api_id, any_value(team_long_name) AS name, sum(strength) AS total, count(strength) AS n
    FROM ({ASSESSMENTS}) LEFT JOIN teams USING (team_api_id)
    GROUP BY team_api_id)
SELECT matches.*, host.name AS home_team, visitor.name AS away_team, 1 AS home_advantage,
       coalesce((host.total * visitor.n - visitor.total * host.n) / (host.n * visitor.n), 0) AS rating_difference
FROM ({MATCHES}) matches
JOIN profiles host ON host.team_api_id = home_team_api_id
JOIN profiles visitor ON visitor.team_api_id = away_team_api_id"""

FEATURES_WITH_FORM = f"""
WITH rated AS (SELECT * FROM ({RATED_MATCHES}) WHERE match_outcome IS NOT NULL),
form AS (
    SELECT match_api_id, side,
           coalesce(sum(scored::BIGINT - conceded) OVER last_ten, 0) AS margin,
           greatest(count(*) OVER last_ten, 1) AS games,
           coalesce(sum({POINTS}) OVER last_five, 0)::INT AS points
    FROM ({appearances("FROM rated")})
    WINDOW last_ten AS (PARTITION BY team_api_id {ORDER_BY_MATCH_TIME} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
           last_five AS (PARTITION BY team_api_id {ORDER_BY_MATCH_TIME} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT rated.*, host.points AS home_points, visitor.points AS away_points,
       (host.points - visitor.points)::DOUBLE AS form_difference,
       coalesce(sum((match_outcome = 2)::INT) OVER meetings / count(*) OVER meetings, 0) AS h2h_home_win_rate,
       (host.margin * visitor.games - visitor.margin * host.games) / (host.games * visitor.games) AS recent_goal_diff
FROM rated
JOIN (FROM form WHERE side = 'home') host USING (match_api_id)
JOIN (FROM form WHERE side = 'away') visitor USING (match_api_id)
WINDOW meetings AS (
    PARTITION BY home_team_api_id, away_team_api_id {ORDER_BY_MATCH_TIME} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

FEATURES_WITH_PLACEHOLDER = f"""
SELECT * EXCLUDE (draw) REPLACE ((draw >> 16)::DOUBLE / {2**48} * 30 - 15 AS form_difference)
FROM ({with_seeded_hash(FEATURES_WITH_FORM, FORM_NOISE)})"""

SCORED_FORECASTS = f"""
SELECT * FROM (SELECT DISTINCT ON (forecast_id) * FROM forecasts) JOIN ({PLAYED_MATCHES}) ON match_api_id = match_id
WHERE prediction IN (0, 1, 2)"""
