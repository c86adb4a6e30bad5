"""Evaluate forecasts and stored models against actual match results.

A forecast is evaluated if it predicts a valid outcome for a played match. Duplicates count once, but distinct
forecasts for the same match all count. ROC curves and AUCs use only forecasts with three finite probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.outcomes import OUTCOME_NAMES, OUTCOMES
from touchline.learning.scoring import score_with_model_table
from touchline.operators import curves, forecasts, metrics, sketches
from touchline.plans import inputs
from touchline.scratch import materialize, resolve_output_folder, tidy
from touchline.sources.tables import read_table
from touchline.stores.metrics_store import MetricsStore
from touchline.stores.model_store import GLOBAL_MODELS


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models by accuracy, weighted F1 and mean AUC."""
    scored = _materialize_scored_forecasts(spark, data_dir)
    summary = metrics.with_summary_metrics(metrics.confusion_counts(scored))
    return metrics.comparison_table(
        metrics.with_mean_auc(summary, curves.class_aucs(scored))
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each model."""
    return metrics.unpivot_confusion_counts(_confusion_counts(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 per outcome."""
    return metrics.class_metrics(_confusion_counts(spark, data_dir))


def accuracy_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Bootstrap confidence intervals for each model's accuracy and weighted F1, to tell real differences from noise."""
    with_intervals = metrics.with_bootstrap_intervals(
        _confusion_counts(spark, data_dir), confidence
    )
    return metrics.with_summary_metrics(with_intervals).select(
        "model_name",
        "forecast_count",
        "accuracy",
        "accuracy_low",
        "accuracy_high",
        "weighted_f1",
        "f1_low",
        "f1_high",
    )


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on the matches both have forecast, using each model's latest forecast."""
    predictions = forecasts.get_latest_predictions(
        read_table(spark, data_dir, "forecasts")
    )
    return forecasts.compare_model_pairs(
        forecasts.join_match_results(
            predictions, inputs.load_played_matches(spark, data_dir)
        )
    )


def forecast_calibration(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Measure each model's calibration by comparing predicted probabilities with observed frequencies."""
    return metrics.calibration_bins(_load_scored_forecasts(spark, data_dir), bins)


def forecast_scoring_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model with proper scoring rules, which, unlike accuracy and AUC, penalize overconfidence."""
    return metrics.scoring_rules(_load_scored_forecasts(spark, data_dir))


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve of every model and outcome."""
    return curves.class_aucs(_materialize_scored_forecasts(spark, data_dir))


@tidy
def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC curve of every model and outcome."""
    points, _ = curves.points_and_aucs(_materialize_scored_forecasts(spark, data_dir))
    return points


def approx_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every AUC to within 0.0025 without sorting the forecasts."""
    return sketches.auc_estimates(
        sketches.binned_curves(_materialize_scored_forecasts(spark, data_dir))
    )


def approx_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate every ROC curve with 101 points for plotting, without sorting the forecasts."""
    return sketches.roc_grid(
        sketches.binned_curves(_materialize_scored_forecasts(spark, data_dir))
    )


@tidy
def roc_explorer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = ("logreg_v1", "mlp_v1", "form_rule"),
    outcomes: Sequence[str] = ("DRAW", "HOME WIN"),
) -> DataFrame:
    """Write every model's ROC curves to the `metrics` store, and return the selected curves with legend labels."""
    metrics_store = f"{resolve_output_folder(spark, output_dir)}/metrics"
    MetricsStore(spark, metrics_store).evaluate(_load_scored_forecasts(spark, data_dir))
    return stored_roc_curves(spark, metrics_store, models, outcomes)


def stored_roc_curves(
    spark: SparkSession,
    metrics_store: str,
    models: Sequence[str] | None = None,
    outcomes: Sequence[str] = OUTCOME_NAMES,
) -> DataFrame:
    """Read the stored ROC curves of the selected models and outcomes (all by default), with legend labels."""
    store = MetricsStore(spark, metrics_store).require()
    return curves.labelled_curves(
        store.roc_points(models), store.class_aucs(models), outcomes
    )


def stored_model_comparison(
    spark: SparkSession, metrics_store: str, required: Sequence[str] = GLOBAL_MODELS
) -> DataFrame:
    """Read the stored accuracy, weighted F1 and mean AUC of every model without recomputing them.

    Fails if any of the `required` models (by default, those of a training run) has no stored metrics.
    """
    return metrics.comparison_table(
        MetricsStore(spark, metrics_store).require(*required).metrics()
    )


@tidy
def metrics_store_overwrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "mlp_v1",
    first_run_cutoff: str = "2024-07-01",
) -> DataFrame:
    """Write all models' metrics to the `forecast_metrics` store, re-evaluate one model, and summarize the store.

    The first run overwrites the whole store and, for `model`, includes only forecasts issued before the cutoff.
    The second run includes all of that model's forecasts.
    """
    store = MetricsStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/forecast_metrics"
    )
    forecasts_df = read_table(spark, data_dir, "forecasts")
    played_matches = inputs.load_played_matches(spark, data_dir)
    is_target_model = F.col("model_name") == model
    is_before_cutoff = F.col("issued_at") < F.lit(first_run_cutoff).cast(
        "timestamp_ntz"
    )
    runs = (
        (~is_target_model | is_before_cutoff, store.metrics().select("model_name")),
        (is_target_model, [model]),
    )
    for run_no, (predicate, models_to_overwrite) in enumerate(runs, start=1):
        store.evaluate(
            forecasts.join_match_results(
                forecasts.get_valid_forecasts(forecasts_df.filter(predicate)),
                played_matches,
            ),
            run_no,
            models_to_overwrite,
        )

    point_counts = (
        store.roc_points()
        .groupBy("model_name")
        .agg(F.expr("count(*) AS roc_point_count"))
    )
    return (
        store.metrics()
        .join(point_counts, "model_name", "left")
        .fillna(0, "roc_point_count")
    )


@tidy
def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_store: str | None = None,
    feature_table: str | None = None,
) -> DataFrame:
    """Score all played matches with every stored model, and write the metrics and ROC curves to the `metrics` store."""
    models = inputs.saved_models(spark, data_dir, model_store).checked_table()
    model_names = models.select("model_name")
    store = MetricsStore(spark, f"{resolve_output_folder(spark, output_dir)}/metrics")
    features = inputs.load_or_build_features(spark, data_dir, feature_table, lean=True)
    store.evaluate(
        score_with_model_table(features, models), names=model_names, rereadable=True
    )

    auc_columns = ("auc_away", "auc_draw", "auc_home")
    auc_exprs = (
        F.expr(f"max(if(class_id = {class_id}, auc, NULL)) AS {column}")
        for class_id, column in zip(OUTCOMES, auc_columns)
    )
    return (
        store.metrics()
        .join(model_names, "model_name", "left_semi")
        .join(store.class_aucs().groupBy("model_name").agg(*auc_exprs), "model_name")
        .selectExpr(
            "model_name",
            "forecast_count AS match_count",
            "accuracy",
            "weighted_f1",
            *auc_columns,
            "mean_auc",
        )
    )


def _load_scored_forecasts(
    spark: SparkSession, data_dir: str, with_probabilities: bool = True
) -> DataFrame:
    valid_forecasts = forecasts.get_valid_forecasts(
        read_table(spark, data_dir, "forecasts"), with_probabilities
    )
    return forecasts.join_match_results(
        valid_forecasts, inputs.load_played_matches(spark, data_dir)
    )


def _materialize_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _load_scored_forecasts(spark, data_dir).select(*metrics.SCORED_COLUMNS)
    )


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        _load_scored_forecasts(spark, data_dir, with_probabilities=False)
    )
