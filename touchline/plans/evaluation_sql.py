"""Reference SQL queries for the evaluation jobs."""

from touchline.plans.inputs_sql import SCORED_FORECASTS, OUTCOME_NAMES
from touchline.plans.predictions_sql import SCORE_MATCH_HISTORY


def _class_counts(scored_sql: str, keys: str) -> str:
    return f"""
SELECT {keys}, class_id, count(*) FILTER (match_outcome = class_id) AS labelled,
       count(*) FILTER (prediction = class_id) AS predicted,
       count(*) FILTER (match_outcome = class_id AND prediction = class_id) AS hits,
       if(predicted = 0, 0, hits / predicted) AS class_precision, if(labelled = 0, 0, hits / labelled) AS class_recall,
       if(hits = 0, 0, 2 * hits / (labelled + predicted)) AS class_f1
FROM (SELECT *, unnest([0, 1, 2]) AS class_id FROM ({scored_sql})) GROUP BY {keys}, class_id"""


def summary_metrics(scored_sql: str, keys: str = "model_name") -> str:
    return f"""
SELECT {keys}, sum(labelled)::BIGINT AS forecast_count, sum(hits)::BIGINT AS correct_count,
       correct_count / forecast_count AS accuracy,
       sum(labelled * class_f1 ORDER BY class_id) / forecast_count AS weighted_f1
FROM ({_class_counts(scored_sql, keys)}) GROUP BY {keys}"""


def _class_scores(scored_sql: str) -> str:
    return f"""
SELECT model_name, class_id, probability[class_id + 1] AS score, match_outcome = class_id AS is_positive
FROM (SELECT *, unnest([0, 1, 2]) AS class_id FROM ({scored_sql}))
WHERE len(probability) = 3 AND len(list_filter(probability, lambda p: isfinite(p))) = 3"""


def _class_aucs(scored_sql: str) -> str:
    """Build the per-class AUC query using the rank-sum formula, assigning tied scores their mean rank."""
    return f"""
SELECT model_name, class_id, count(*) FILTER (is_positive) AS positives, count(*) - positives AS negatives,
       (sum(mean_rank) FILTER (is_positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM ({_class_scores(scored_sql)})
    WINDOW ascending AS (PARTITION BY model_name, class_id ORDER BY score))
GROUP BY model_name, class_id"""


def _all_metrics(scored_sql: str) -> str:
    return f"""
SELECT * REPLACE (coalesce(mean_auc, 0) AS mean_auc)
FROM ({summary_metrics(scored_sql)})
LEFT JOIN (
    SELECT model_name, list(auc ORDER BY class_id) AS aucs, list_avg(aucs) AS mean_auc
    FROM ({_class_aucs(scored_sql)}) GROUP BY model_name) USING (model_name)"""


CLASS_REPORT = _class_counts(SCORED_FORECASTS, "model_name")

CLASS_AUC = _class_aucs(SCORED_FORECASTS)

MODEL_COMPARISON = f"""
SELECT model_name, forecast_count, accuracy, weighted_f1, mean_auc, printf('%.4f', accuracy) AS accuracy_text,
       printf('%.4f', weighted_f1) AS f1_text, printf('%.4f', mean_auc) AS auc_text
FROM ({_all_metrics(SCORED_FORECASTS)})"""

CONFUSION_MATRIX = f"""
SELECT model_name, (cell // 3)::INT AS true_outcome, (cell % 3)::INT AS prediction,
       count(*) FILTER (3 * match_outcome + pick = cell) AS forecast_count,
       forecast_count / nullif(count(*) FILTER (match_outcome = cell // 3), 0) AS outcome_share
FROM (SELECT model_name, match_outcome, prediction AS pick, unnest(range(9)) AS cell FROM ({SCORED_FORECASTS}))
GROUP BY model_name, cell"""

MODEL_PAIR_COMPARISON = f"""
WITH picks AS (
    SELECT model_name, match_id, prediction, prediction = match_outcome AS is_right FROM ({SCORED_FORECASTS})
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY model_name, match_id))
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_matches,
       count(*) FILTER (a.prediction = b.prediction) AS same_prediction,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       (only_a_right - only_b_right) / shared_matches AS accuracy_gap
FROM picks a JOIN picks b ON a.match_id = b.match_id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""

FORECAST_CALIBRATION = f"""
SELECT model_name, class_id, least(greatest(floor(10 * score), 0), 9)::INT AS bin_no, count(*) AS forecast_count,
       avg(score) AS mean_probability, count(*) FILTER (is_positive) / count(*) AS observed_share
FROM ({_class_scores(SCORED_FORECASTS)}) GROUP BY model_name, class_id, bin_no"""

FORECAST_SCORING_RULES = f"""
WITH usable AS (
    SELECT model_name, match_outcome, list_transform(probability, lambda p: p / list_sum(probability)) AS chances,
           list_transform(chances, lambda p, i: p - (match_outcome = i - 1)::INT) AS errors
    FROM ({SCORED_FORECASTS})
    WHERE len(probability) = 3 AND len(list_filter(probability, lambda p: isfinite(p) AND p >= 0)) = 3
      AND list_sum(probability) > 0)
SELECT model_name, count(*) AS forecast_count, avg(-ln(greatest(chances[match_outcome + 1], 5e-324))) AS log_loss,
       avg(list_dot_product(errors, errors)) AS brier_score,
       avg(errors[1] ** 2 + (errors[1] + errors[2]) ** 2) / 2 AS ranked_probability_score
FROM usable GROUP BY model_name"""

ROC_CURVES = f"""
WITH points AS (
    SELECT DISTINCT model_name, class_id, score, count(*) FILTER (NOT is_positive) OVER descending AS false_positives,
           count(*) FILTER (is_positive) OVER descending AS true_positives
    FROM ({_class_scores(SCORED_FORECASTS)})
    WINDOW descending AS (PARTITION BY model_name, class_id ORDER BY score DESC)),
corners AS (
    FROM points
    WINDOW curve AS (PARTITION BY model_name, class_id ORDER BY score DESC)
    QUALIFY lead(false_positives) OVER curve + lag(false_positives) OVER curve IS DISTINCT FROM 2 * false_positives
         OR lead(true_positives) OVER curve + lag(true_positives) OVER curve IS DISTINCT FROM 2 * true_positives),
curves AS (FROM ({CLASS_AUC}) WHERE auc IS NOT NULL)
SELECT model_name, class_id, row_number() OVER (PARTITION BY model_name, class_id ORDER BY score DESC) AS point_no,
       score AS threshold, false_positives / negatives AS fpr, true_positives / positives AS tpr
FROM corners JOIN curves USING (model_name, class_id)
UNION ALL
SELECT model_name, class_id, 0, NULL, 0, 0 FROM curves"""

ROC_EXPLORER = f"""
SELECT model_name, {OUTCOME_NAMES}[class_id + 1] AS outcome_name, point_no, fpr, tpr, auc,
       printf('%s - %s (AUC: %.2f)', model_name, outcome_name, auc) AS legend
FROM ({ROC_CURVES}) JOIN ({CLASS_AUC}) USING (model_name, class_id)
WHERE model_name IN ('logreg_v1', 'mlp_v1', 'form_rule') AND outcome_name IN ('DRAW', 'HOME WIN')"""

METRICS_STORE_OVERWRITE = f"""
SELECT model_name, if(model_name = 'mlp_v1', 2, 1) AS run_no, forecast_count, accuracy, weighted_f1, mean_auc,
       coalesce(points, 0) AS roc_point_count
FROM ({MODEL_COMPARISON})
LEFT JOIN (SELECT model_name, count(*) AS points FROM ({ROC_CURVES}) GROUP BY model_name) USING (model_name)"""

EVALUATE_SAVED_MODELS = f"""
WITH scored AS MATERIALIZED (SELECT *, [p_away, p_draw, p_home] AS probability FROM ({SCORE_MATCH_HISTORY}))
SELECT model_name, forecast_count AS match_count, accuracy, weighted_f1, aucs[1] AS auc_away, aucs[2] AS auc_draw,
       aucs[3] AS auc_home, mean_auc
FROM ({_all_metrics("FROM scored")})"""
