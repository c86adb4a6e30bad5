"""SQL equivalents of the data splitting and feature scaling jobs."""

from touchline.functions.draws import SPLITTING
from touchline.plans.inputs_sql import FEATURES_WITH_FORM, with_seeded_hash
from touchline.sources.schemas import FEATURES

_RANKED_BY_HASH = f"""
WITH drawn AS ({with_seeded_hash(FEATURES_WITH_FORM, SPLITTING)}),
counts AS (
    SELECT match_outcome, count(*) AS outcome_rows, sum(count(*)) OVER () AS total FROM drawn GROUP BY match_outcome),
shares AS (
    SELECT *, total - (total + 4) // 5 AS places, outcome_rows * places // total AS share,
           outcome_rows * places % total AS remainder
    FROM counts),
quotas AS (
    SELECT match_outcome, outcome_rows,
           (share + (row_number() OVER (ORDER BY remainder DESC, match_outcome) <= places - sum(share) OVER ())::INT
           )::BIGINT AS quota
    FROM shares)
SELECT match_api_id, match_outcome, outcome_rows, quota, dealt_before,
       row_number() OVER (PARTITION BY match_outcome ORDER BY draw >> 63 DESC, draw) AS place
FROM drawn
JOIN (SELECT *, sum(quota) OVER (ORDER BY match_outcome) - quota AS dealt_before FROM quotas) USING (match_outcome)"""

STRATIFIED_SPLIT = f"""
SELECT match_api_id, match_outcome, place > quota AS is_test, outcome_rows - quota AS outcome_test_rows
FROM ({_RANKED_BY_HASH})"""

STRATIFIED_FOLDS = f"""
SELECT match_api_id, match_outcome,
       CASE WHEN place <= (dealt_before + quota + 2) // 3 - (dealt_before + 2) // 3 THEN 0
            WHEN place <= quota - ((dealt_before + quota) // 3 - dealt_before // 3) THEN 1
            WHEN place <= quota THEN 2 END AS fold,
       quota AS outcome_train_rows
FROM ({_RANKED_BY_HASH})"""


def _scale(feature: str) -> str:
    return f"if(min({feature}) = max({feature}), 1, stddev_pop({feature}))"


SCALER_FIT = f"WITH features AS ({FEATURES_WITH_FORM})\n" + "\nUNION ALL\n".join(
    f"""SELECT {feature_no} AS feature_no, '{feature}' AS feature_name, count(*) AS row_count,
               avg({feature}) AS feature_mean, {_scale(feature)} AS feature_scale
        FROM features HAVING count(*) > 0"""
    for feature_no, feature in enumerate(FEATURES, start=1)
)

_STANDARDISED = ", ".join(
    f"({feature} - (SELECT avg({feature}) FROM training)) / (SELECT {_scale(feature)} FROM training) AS z_{feature}"
    for feature in FEATURES
)

SCALED_FEATURES = f"""
WITH features AS (SELECT *, coalesce(match_date >= '2023-07-01', true) AS is_test FROM ({FEATURES_WITH_FORM})),
training AS (FROM features WHERE NOT is_test)
SELECT match_api_id, is_test, {_STANDARDISED}, match_outcome FROM features WHERE EXISTS (FROM training)"""
