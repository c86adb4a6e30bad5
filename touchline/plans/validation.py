"""Baseline model validation: cross-validation, walk-forward backtesting and feature ablation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.calendar import season
from touchline.functions.outcomes import HOME_WIN
from touchline.learning.training_set import TrainingSet
from touchline.learning.validation import (
    Candidate,
    CrossValidation,
    ablate,
    walk_forward,
)
from touchline.operators.splits import HOLDOUT_START, with_dealt_folds, with_time_split
from touchline.plans import inputs
from touchline.scratch import tidy
from touchline.plans.history import rating_difference_as_of
from touchline.sources.schemas import DOUBLE, INT, LONG, STRING, struct
from touchline.sources.tables import create_small_dataframe


@tidy
def cv_fitness(
    spark: SparkSession,
    data_dir: str,
    c_values: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0),
    max_iter: int = 200,
    feature_table: str | None = None,
) -> DataFrame:
    """Cross-validate the logistic model on three fixed folds for each inverse regularization strength in `c_values`."""
    features_df = inputs.load_or_build_features(spark, data_dir, feature_table)
    candidates = [Candidate(float(c), max_iter) for c in c_values]
    with TrainingSet(
        inputs.materialize_for_training(with_dealt_folds(features_df), "fold"), "fold"
    ) as training_set:
        scores = CrossValidation(training_set).fitness(candidates)
    return create_small_dataframe(
        spark,
        (
            (index, *candidates[index], score.accuracy, score.log_loss)
            for index, score in enumerate(scores)
        ),
        struct(
            candidate=INT,
            c=DOUBLE,
            max_iter=INT,
            cv_accuracy=DOUBLE,
            cv_log_loss=DOUBLE,
        ),
    )


@tidy
def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline model, retraining before each season on earlier seasons only.

    Ratings are point-in-time, using only prior assessments. Undated matches have no season and are excluded.
    """
    dated_df = (
        inputs.compute_features(spark, data_dir)
        .filter("match_date IS NOT NULL")
        .drop("rating_difference")
    )
    features_df = dated_df.join(
        rating_difference_as_of(spark, data_dir).hint("merge"), "match_api_id"
    )
    materialized_df = inputs.materialize_for_training(
        features_df.withColumn("season", season("match_date")), "season"
    )
    with TrainingSet(materialized_df, "season") as training_set:
        results = walk_forward(training_set)
    home_wins = {
        year: int(profile.outcome_rows[HOME_WIN])
        for year, profile in training_set.profiles.items()
    }
    return create_small_dataframe(
        spark,
        (
            (year, fit.train.rows, *fit.held_out, home_wins[year] / fit.held_out.rows)
            for year, fit in results.items()
        ),
        struct(
            season=INT,
            train_rows=LONG,
            test_rows=LONG,
            log_loss=DOUBLE,
            accuracy=DOUBLE,
            home_win_share=DOUBLE,
        ),
    )


@tidy
def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    holdout_start: str = HOLDOUT_START,
    feature_table: str | None = None,
) -> DataFrame:
    """Measure each feature's importance by retraining without it and testing on matches from `holdout_start` onward."""
    split_df = with_time_split(
        inputs.load_or_build_features(spark, data_dir, feature_table), holdout_start
    )
    with TrainingSet(split_df, "is_test") as training_set:
        results = ablate(training_set, train_part=0, test_part=1)
    return create_small_dataframe(
        spark,
        (
            (
                name,
                fit.train.rows,
                fit.held_out.rows,
                fit.train.log_loss,
                fit.held_out.log_loss,
                fit.held_out.accuracy,
            )
            for name, fit in results.items()
        ),
        struct(
            left_out=STRING,
            train_rows=LONG,
            test_rows=LONG,
            train_log_loss=DOUBLE,
            test_log_loss=DOUBLE,
            test_accuracy=DOUBLE,
        ),
    )
