"""Evaluate forecasts from external models against match results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import OUTCOMES, PROBABILITY_COLUMNS
from touchline.operators.lookup import adaptive_skew_join

VALID_PREDICTION = f"prediction IN {OUTCOMES}"


def get_valid_forecasts(
    forecasts: DataFrame, with_probabilities: bool = True
) -> DataFrame:
    """Return deduplicated forecasts with a valid prediction. Probabilities are null unless there are three, all finite.

    Pass `with_probabilities=False` when only the predictions are needed, to avoid reading the widest column.
    """
    columns = ["forecast_id", "model_name", "match_id AS match_api_id", "prediction"]
    if with_probabilities:
        all_finite = " AND ".join(
            f"abs(get(probability, {k})) < double('inf')" for k in OUTCOMES
        )
        is_complete = f"array_size(probability) = {len(OUTCOMES)} AND {all_finite}"
        columns += [
            f"if({is_complete}, get(probability, {k}), NULL) AS {p}"
            for k, p in zip(OUTCOMES, PROBABILITY_COLUMNS)
        ]
    return forecasts.filter(VALID_PREDICTION).selectExpr(*columns).distinct()


def join_match_results(forecasts: DataFrame, played: DataFrame) -> DataFrame:
    """Inner join forecasts to played matches to produce a scored table."""
    return adaptive_skew_join(forecasts, played, "match_api_id")


def get_latest_predictions(forecasts: DataFrame) -> DataFrame:
    """Return each model's latest valid prediction for each match."""
    grouped = forecasts.filter(VALID_PREDICTION).groupBy(
        F.expr("match_id AS match_api_id"), "model_name"
    )
    return grouped.agg(F.expr("max_by(prediction, forecast_id) AS prediction"))


def compare_model_pairs(predictions: DataFrame) -> DataFrame:
    """Compare the accuracy of each pair of models on the matches that both predicted.

    `predictions` holds the latest predictions joined to match outcomes, at most one per model and match. Matches with
    the same outcome and predictions are pre-aggregated, so pairs are generated per prediction pattern. The number of
    patterns depends on the number of models rather than the number of matches.
    """
    patterns = (
        predictions.groupBy("match_api_id", "match_outcome")
        .agg(
            F.expr("sort_array(collect_list(struct(model_name, prediction))) AS picks")
        )
        .groupBy("match_outcome", "picks")
        .agg(F.expr("count(*) AS matches"))
    )
    pairs = patterns.selectExpr("*", "posexplode(picks) AS (place, a)").selectExpr(
        "match_outcome",
        "matches",
        "a",
        "explode(slice(picks, place + 2, size(picks))) AS b",
    )
    a_correct = "a.prediction = match_outcome"
    b_correct = "b.prediction = match_outcome"
    count_conditions = {
        "shared_matches": "true",
        "same_prediction": "a.prediction = b.prediction",
        "both_right": f"{a_correct} AND {b_correct}",
        "only_a_right": f"{a_correct} AND NOT {b_correct}",
        "only_b_right": f"NOT {a_correct} AND {b_correct}",
        "both_wrong": f"NOT {a_correct} AND NOT {b_correct}",
    }
    return (
        pairs.groupBy(
            F.expr("a.model_name AS model_a"), F.expr("b.model_name AS model_b")
        )
        .agg(
            *(
                F.expr(f"sum(if({condition}, matches, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .selectExpr(
            "*", "(only_a_right - only_b_right) / shared_matches AS accuracy_gap"
        )
    )
