"""Jobs that run for every cohort (a list of teams) in the cohort table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.outcomes import OUTCOMES, log_loss
from touchline.learning.grouped import fit_grouped_models
from touchline.learning.logistic import fit_logistic
from touchline.learning.scoring import score, score_with_own_logistic
from touchline.learning.training_set import TrainingSet
from touchline.operators import cohorts, forecasts, metrics
from touchline.operators.lookup import LookupTable
from touchline.operators.matches import TEAM_PAIR_KEY, with_team_names
from touchline.operators.splits import (
    HOLDOUT_START,
    with_split_per_group,
    with_time_split,
    with_training_quotas,
)
from touchline.parallel import run_concurrently
from touchline.plans import inputs
from touchline.scratch import materialize, resolve_output_folder, tidy
from touchline.sources.schemas import BOOLEAN, DOUBLE, FEATURES, LONG, STRING, struct
from touchline.sources.tables import read_table, create_small_dataframe, write_table
from touchline.stores.metrics_store import MetricsStore
from touchline.stores.model_store import ModelStore

# Cohort models are small and numerous, so about this many share a directory. Replacing one rewrites its directory.
COHORTS_PER_FOLDER = 200

_CONTEST = struct(
    cohort_name=STRING,
    train_rows=LONG,
    test_rows=LONG,
    cohort_log_loss=DOUBLE,
    global_log_loss=DOUBLE,
    cohort_is_better=BOOLEAN,
)


def cohort_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate team names against the team table, since a misspelled or ambiguous name silently changes a cohort."""
    return cohorts.check_names(
        read_table(spark, data_dir, "cohorts"), read_table(spark, data_dir, "teams")
    )


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every cohort before training: its label, size, small-sample flag and outcome distribution."""
    cohorts_df = read_table(spark, data_dir, "cohorts")
    return cohorts.describe_cohorts(
        cohorts_df,
        cohorts.cohort_outcomes(
            inputs.load_rated_matches(spark, data_dir, named=True), cohorts_df
        ),
    )


def cohort_matches(
    spark: SparkSession, data_dir: str, feature_table: str | None = None
) -> DataFrame:
    """Select, for every cohort, the feature rows of all matches involving one of its teams.

    Features are computed before filtering, so an opponent's history includes its matches outside the cohort.
    """
    if feature_table is None:
        features = inputs.compute_features(
            spark, data_dir, inputs.PLACEHOLDER_FORM, named=True
        )
    else:
        features = inputs.load_or_build_features(spark, data_dir, feature_table)
    return cohorts.in_cohorts(
        features.drop("match_date"), read_table(spark, data_dir, "cohorts")
    )


@tidy
def cohort_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_table: str | None = None,
) -> DataFrame:
    """Train and evaluate a logistic model for every cohort with enough matches, each with its own split and scaler.

    Writes `cohort_summary` and the `cohort_models` and `cohort_metrics` stores to the output directory. Models are
    named `<cohort_name>_logreg`. If a listed cohort is not trained, its model from a previous run is deleted.
    """
    output_path = resolve_output_folder(spark, output_dir)
    cohorts_df = read_table(spark, data_dir, "cohorts")
    num_buckets = max(1, math.ceil(cohorts_df.count() / COHORTS_PER_FOLDER))
    model_store = ModelStore(spark, f"{output_path}/cohort_models", num_buckets)
    metrics_store = MetricsStore(spark, f"{output_path}/cohort_metrics", num_buckets)
    model_name = F.concat("cohort_name", F.lit(cohorts.COHORT_MODEL_SUFFIX))
    model_names = cohorts_df.select(model_name.alias("model_name"))

    features = inputs.load_or_build_features(
        spark, data_dir, feature_table, inputs.PLACEHOLDER_FORM, named=True
    )
    outcomes, matches = run_concurrently(
        spark,
        lambda: materialize(cohorts.cohort_outcomes(features, cohorts_df)),
        lambda: cohorts.in_cohorts(features, cohorts_df),
    )
    summary = cohorts.describe_cohorts(cohorts_df, outcomes)
    quotas = with_training_quotas(outcomes.filter(cohorts.TRAINABLE)).withColumn(
        "model_name", model_name
    )
    split_df = with_split_per_group(matches, quotas, "cohort_name").withColumn(
        "model_name", model_name
    )
    split_df = inputs.materialize_for_training(split_df, "model_name", "is_test")
    train_sizes = quotas.selectExpr(
        "model_name", "quotas[0] + quotas[1] + quotas[2] AS train_rows"
    )
    models = fit_grouped_models(split_df.filter("NOT is_test"), train_sizes)

    scored = score_with_own_logistic(split_df, models)
    train_metric_exprs = (
        F.expr("count(*) AS train_rows"),
        F.avg(log_loss("match_outcome")).alias("train_log_loss"),
    )
    train_metrics, *_ = run_concurrently(
        spark,
        lambda: materialize(
            scored.filter("NOT is_test").groupBy("model_name").agg(*train_metric_exprs)
        ),
        lambda: metrics_store.evaluate(scored.filter("is_test"), names=model_names),
        lambda: model_store.save_all(models, model_names),
        lambda: write_table(summary, f"{output_path}/cohort_summary"),
    )
    return (
        summary.withColumn("model_name", model_name)
        .join(
            train_metrics.join(metrics_store.metrics(), "model_name"),
            "model_name",
            "left",
        )
        .selectExpr(
            "cohort_name",
            "match_count",
            "is_small",
            "train_rows IS NOT NULL AS trained",
            "train_rows",
            "forecast_count AS test_rows",
            "accuracy",
            "weighted_f1",
            "mean_auc",
            "train_log_loss",
        )
    )


@tidy
def cohort_versus_global(
    spark: SparkSession,
    data_dir: str,
    holdout_start: str = HOLDOUT_START,
    feature_table: str | None = None,
) -> DataFrame:
    """Compare the log loss of each cohort's model and the global model on its matches from `holdout_start` onward.

    A cohort is eligible if it has holdout matches and its training matches include all three outcomes.
    """
    features = with_time_split(
        inputs.load_or_build_features(spark, data_dir, feature_table, named=True),
        holdout_start,
    )
    cohort_features = cohorts.in_cohorts(
        features, read_table(spark, data_dir, "cohorts")
    )
    cohort_features = materialize(
        cohort_features.selectExpr(
            "cohort_name AS model_name", "is_test", "match_outcome", *FEATURES
        )
    )
    eligibility_checks = [
        "bool_or(is_test)",
        *(
            f"bool_or(NOT is_test AND match_outcome = {outcome})"
            for outcome in OUTCOMES
        ),
    ]
    eligible = LookupTable.of(
        cohort_features.groupBy("model_name")
        .agg(
            F.expr("count_if(NOT is_test) AS train_rows"),
            F.expr(f"{' AND '.join(eligibility_checks)} AS is_eligible"),
        )
        .filter("is_eligible")
    )
    cohort_train_df = eligible.attach(
        cohort_features.filter("NOT is_test"), "model_name", "left_semi"
    )

    with TrainingSet(features.filter("NOT is_test")) as training_set:
        if not training_set.has_every_outcome(training_set.parts):
            return create_small_dataframe(spark, [], _CONTEST)
        global_model, per_cohort_models = run_concurrently(
            spark,
            lambda: fit_logistic(training_set),
            lambda: fit_grouped_models(cohort_train_df, eligible.table),
        )

    loss = log_loss("match_outcome")
    global_losses = score(cohort_features.filter("is_test"), global_model).select(
        *cohort_features.columns, loss.alias("global_loss")
    )
    test_metrics = (
        score_with_own_logistic(global_losses, per_cohort_models)
        .groupBy("model_name")
        .agg(
            F.expr("count(*) AS test_rows"),
            F.avg(loss).alias("cohort_log_loss"),
            F.expr("avg(global_loss) AS global_log_loss"),
        )
    )
    return eligible.attach(test_metrics, "model_name").selectExpr(
        "model_name AS cohort_name",
        "train_rows",
        "test_rows",
        "cohort_log_loss",
        "global_log_loss",
        "cohort_log_loss < global_log_loss AS cohort_is_better",
    )


def cohort_forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the external models' accuracy and weighted F1 on the matches of each cohort."""
    predictions = forecasts.get_valid_forecasts(
        read_table(spark, data_dir, "forecasts"), with_probabilities=False
    )
    team_pair_counts = metrics.confusion_counts(
        forecasts.join_match_results(
            predictions, inputs.load_played_matches(spark, data_dir)
        ),
        [*TEAM_PAIR_KEY, "model_name"],
    )
    counts_with_names = with_team_names(
        team_pair_counts, read_table(spark, data_dir, "teams")
    )
    cohort_counts = cohorts.in_cohorts(
        counts_with_names, read_table(spark, data_dir, "cohorts")
    )
    return metrics.with_summary_metrics(
        metrics.sum_confusion_counts(cohort_counts, ["cohort_name", "model_name"])
    ).selectExpr(
        "cohort_name",
        "model_name",
        "forecast_count",
        "correct_count",
        "accuracy",
        "weighted_f1",
        f"forecast_count < {cohorts.SMALL_COHORT_MATCHES} AS is_small",
    )
