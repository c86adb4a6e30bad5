"""Accuracy, F1 and related classification metrics.

The input is a scored DataFrame with `model_name`, the true `match_outcome`, the `prediction`, and the three
probability columns, which are all null if a model outputs no probabilities. Most metrics derive from the nine
confusion matrix counts, so the scored rows are pre-aggregated to those counts before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.draws import SEED
from touchline.functions.numbers import format_fixed_decimals, percent, ratio_or_zero
from touchline.functions.outcomes import OUTCOMES, PROBABILITY_COLUMNS, log_loss

SCORED_COLUMNS = ("model_name", "match_outcome", "prediction", *PROBABILITY_COLUMNS)

# `cell_<true outcome>_<prediction>` holds the row count of one confusion matrix cell.
CONFUSION_CELL_COLUMNS = [
    f"cell_{outcome}_{prediction}" for outcome in OUTCOMES for prediction in OUTCOMES
]

BOOTSTRAP_DRAWS = 4000


def outcome_distribution(matches: DataFrame) -> DataFrame:
    """Return the count and share of each observed outcome, ranked by descending frequency."""
    counts = matches.groupBy("match_outcome").agg(F.expr("count(*) AS match_count"))
    ranked = counts.selectExpr(
        "sum(match_count) AS total",
        "sort_array(collect_list(struct(-match_count, match_outcome, match_count))) AS r",
    ).selectExpr("total", "posexplode(r) AS (place, outcome)")
    return ranked.select(
        "outcome.match_outcome",
        "outcome.match_count",
        F.expr("outcome.match_count / total AS outcome_share"),
        F.concat(
            percent("outcome.match_count", "total").cast("string"), F.lit("%")
        ).alias("percent_text"),
        F.expr("place + 1 AS frequency_rank"),
    )


def confusion_counts(
    scored: DataFrame, keys: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Return one row per key with the nine `CONFUSION_CELL_COLUMNS`."""
    cell_counts = (
        F.expr(
            f"count_if(match_outcome = {outcome} AND prediction = {prediction}) AS cell_{outcome}_{prediction}"
        )
        for outcome in OUTCOMES
        for prediction in OUTCOMES
    )
    return scored.groupBy(*keys).agg(*cell_counts)


def sum_confusion_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up finer-grained confusion counts to `keys`."""
    return counts.groupBy(*keys).agg(
        *(F.expr(f"sum({cell}) AS {cell}") for cell in CONFUSION_CELL_COLUMNS)
    )


def with_summary_metrics(counts: DataFrame) -> DataFrame:
    """Add `forecast_count`, `correct_count`, `accuracy` and `weighted_f1` to confusion counts."""
    weighted_f1_sum = " + ".join(f"{_support(k)} * {_class_f1(k)}" for k in OUTCOMES)
    return counts.selectExpr(
        "*",
        f"{' + '.join(CONFUSION_CELL_COLUMNS)} AS forecast_count",
        f"{' + '.join(map(_true_positives, OUTCOMES))} AS correct_count",
    ).selectExpr(
        "*",
        "correct_count / forecast_count AS accuracy",
        f"({weighted_f1_sum}) / forecast_count AS weighted_f1",
    )


def with_mean_auc(metrics: DataFrame, class_aucs: DataFrame) -> DataFrame:
    """Add the macro average of each model's non-null AUCs, or 0 if it has none."""
    # Sum in class order so the floating-point result is identical across runs.
    auc_sum = " + ".join(
        f"coalesce(max(if(class_id = {k}, auc, NULL)), 0D)" for k in OUTCOMES
    )
    mean_aucs = class_aucs.groupBy("model_name").agg(
        ratio_or_zero(auc_sum, "count(auc)").alias("mean_auc")
    )
    return metrics.join(mean_aucs, "model_name", "left").fillna(0.0, "mean_auc")


def comparison_table(metrics: DataFrame) -> DataFrame:
    """Return each model's accuracy, weighted F1 and mean AUC, as numbers and formatted to four decimal places."""
    metrics_by_alias = {
        "accuracy_text": "accuracy",
        "f1_text": "weighted_f1",
        "auc_text": "mean_auc",
    }
    formatted_columns = (
        format_fixed_decimals(metric, 4).alias(alias)
        for alias, metric in metrics_by_alias.items()
    )
    return metrics.select(
        "model_name", "forecast_count", *metrics_by_alias.values(), *formatted_columns
    )


def unpivot_confusion_counts(counts: DataFrame) -> DataFrame:
    """Unpivot to nine rows per model, including zero counts, with each cell's share of its true outcome."""
    stack_args = ", ".join(
        f"{outcome}, {pred}, cell_{outcome}_{pred}, try_divide(cell_{outcome}_{pred}, {_support(outcome)})"
        for outcome in OUTCOMES
        for pred in OUTCOMES
    )
    return counts.selectExpr(
        "model_name",
        f"stack({len(CONFUSION_CELL_COLUMNS)}, {stack_args}) AS (true_outcome, prediction, forecast_count, outcome_share)",
    )


def class_metrics(counts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per model and outcome, defaulting to 0 where undefined."""
    stack_args = ", ".join(
        f"{k}, {_support(k)}, {_predicted_count(k)}, {_true_positives(k)}"
        for k in OUTCOMES
    )
    stack_expr = (
        f"stack({len(OUTCOMES)}, {stack_args}) AS (class_id, labelled, predicted, hits)"
    )
    return counts.selectExpr("model_name", stack_expr).withColumns(
        {
            "class_precision": ratio_or_zero("hits", "predicted"),
            "class_recall": ratio_or_zero("hits", "labelled"),
            "class_f1": ratio_or_zero("2 * hits", "labelled + predicted"),
        }
    )


def explode_class_scores(scored: DataFrame) -> DataFrame:
    """Explode rows that have probabilities into one row per outcome, with its `score` and one-vs-rest label."""
    stack_args = ", ".join(
        f"{k}, {column}, match_outcome = {k}"
        for k, column in zip(OUTCOMES, PROBABILITY_COLUMNS)
    )
    return scored.filter("p_home IS NOT NULL").selectExpr(
        "model_name",
        f"stack({len(OUTCOMES)}, {stack_args}) AS (class_id, score, is_positive)",
    )


def calibration_bins(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed frequency per model, outcome and probability bin."""
    bin_index = F.expr(
        f"int(floor(greatest(0D, least({num_bins} * score, {num_bins - 1}D)))) AS bin_no"
    )
    return (
        explode_class_scores(scored)
        .groupBy("model_name", "class_id", bin_index)
        .agg(
            F.expr("count(*) AS forecast_count"),
            F.expr("avg(score) AS mean_probability"),
            F.expr("count_if(is_positive) / count(*) AS observed_share"),
        )
    )


def scoring_rules(scored: DataFrame) -> DataFrame:
    """Compute each model's mean log loss, Brier score and ranked probability score (RPS); lower is better.

    Rounded probabilities are first normalized to sum to 1, and rows that cannot be normalized are dropped. RPS
    treats outcomes as ordinal: a draw is closer to a home win than an away win is.
    """
    prob_sum = " + ".join(PROBABILITY_COLUMNS)
    forecasts = scored.filter(
        f"least({', '.join(PROBABILITY_COLUMNS)}) >= 0 AND {prob_sum} > 0"
    )
    forecasts = forecasts.withColumns(
        {column: F.expr(f"{column} / ({prob_sum})") for column in PROBABILITY_COLUMNS}
    )
    away_error, draw_error, home_error = (
        f"pow({PROBABILITY_COLUMNS[k]} - int(match_outcome = {k}), 2)" for k in OUTCOMES
    )
    return forecasts.groupBy("model_name").agg(
        F.expr("count(*) AS forecast_count"),
        F.avg(log_loss("match_outcome")).alias("log_loss"),
        F.expr(f"avg({away_error} + {draw_error} + {home_error}) AS brier_score"),
        F.expr(f"avg({away_error} + {home_error}) / 2 AS ranked_probability_score"),
    )


def with_bootstrap_intervals(
    counts: DataFrame, confidence: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Add `accuracy_low`, `accuracy_high`, `f1_low` and `f1_high` to confusion counts.

    Resampling rows with replacement is equivalent to sampling counts from a multinomial over the nine cells,
    so the cost of the bootstrap is independent of the number of forecasts.
    """
    field_names = ("accuracy_low", "accuracy_high", "f1_low", "f1_high")

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def compute_intervals(cell_counts: pa.Array) -> pa.Array:
        matrices = (
            cell_counts.flatten().to_numpy().reshape(-1, len(CONFUSION_CELL_COLUMNS))
        )
        bounds = np.array(
            [_bootstrap_intervals(matrix, confidence, seed) for matrix in matrices]
        ).reshape(-1, len(field_names))
        return pa.StructArray.from_arrays(list(bounds.T), field_names)

    return counts.withColumn(
        "bounds", compute_intervals(F.array(*CONFUSION_CELL_COLUMNS))
    ).select(*counts.columns, "bounds.*")


def _bootstrap_intervals(
    cell_counts: np.ndarray, confidence: float, seed: int
) -> np.ndarray:
    row_count = cell_counts.sum()
    samples = np.random.default_rng(seed).multinomial(
        row_count, cell_counts / row_count, BOOTSTRAP_DRAWS
    )
    samples = samples.reshape(-1, len(OUTCOMES), len(OUTCOMES)).astype(float)
    true_positives = samples.diagonal(axis1=1, axis2=2)
    support = samples.sum(axis=2)
    predicted = samples.sum(axis=1)
    class_f1 = 2 * true_positives / np.maximum(support + predicted, 1)
    metrics = (
        np.stack([true_positives.sum(axis=1), (support * class_f1).sum(axis=1)])
        / row_count
    )
    return np.quantile(
        metrics,
        [(1 - confidence) / 2, (1 + confidence) / 2],
        axis=1,
        method="inverted_cdf",
    ).T.ravel()


def _true_positives(outcome: int) -> str:
    return f"cell_{outcome}_{outcome}"


def _support(outcome: int) -> str:
    return "({})".format(
        " + ".join(f"cell_{outcome}_{prediction}" for prediction in OUTCOMES)
    )


def _predicted_count(prediction: int) -> str:
    return "({})".format(
        " + ".join(f"cell_{outcome}_{prediction}" for outcome in OUTCOMES)
    )


def _class_f1(outcome: int) -> str:
    return f"coalesce(try_divide(2 * {_true_positives(outcome)}, {_support(outcome)} + {_predicted_count(outcome)}), 0D)"
