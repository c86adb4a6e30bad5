"""Jobs that run the genetic hyperparameter search and analyse trial logs from previous searches."""

from __future__ import annotations

import hashlib
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from touchline.learning.search import (
    SearchSettings,
    Trial,
    evolve,
    is_over,
    refit,
    tune,
)
from touchline.learning.training_set import TrainingSet
from touchline.operators import trials as logs
from touchline.operators.splits import with_stratified_split
from touchline.plans import inputs
from touchline.scratch import resolve_output_folder, tidy
from touchline.sources.schemas import FEATURES, INT, struct
from touchline.sources.tables import read_table, create_small_dataframe
from touchline.sources.versioned_table import VersionedTable
from touchline.stores.model_store import TUNED_MODEL, ModelStore
from touchline.stores.trial_store import TRIAL_FIELDS, store_trials, with_winner


@tidy
def genetic_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: SearchSettings = SearchSettings(),
    feature_table: str | None = None,
) -> DataFrame:
    """Tune logistic regression by genetic search on the training set; save the trials and the refitted best model."""
    output_path = resolve_output_folder(spark, output_dir)
    with TrainingSet(
        _load_training_rows(spark, data_dir, feature_table), "fold"
    ) as training_set:
        tuning_result = tune(training_set, search)
    ModelStore(spark, f"{output_path}/models").save(TUNED_MODEL, tuning_result.model)
    return store_trials(spark, tuning_result.trials, f"{output_path}/trials")


@tidy
def resumable_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: SearchSettings = SearchSettings(),
    stop_after: int | None = None,
    feature_table: str | None = None,
) -> DataFrame:
    """Start or resume a genetic search, checkpointing every generation, and return the trial log.

    A run ends once generation `stop_after` is committed or the search completes. On completion, the best candidate is
    refitted and saved. Each combination of training data and settings has a separate log under `search_logs`.
    """
    rows = _load_training_rows(spark, data_dir, feature_table)
    return _resume_search(
        rows, resolve_output_folder(spark, output_dir), search, stop_after
    )


@tidy
def genetic_search_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: SearchSettings = SearchSettings(),
    stop_after: int = 3,
    feature_table: str | None = None,
) -> DataFrame:
    """Run the search until generation `stop_after` is committed, then resume from that checkpoint to completion."""
    rows = _load_training_rows(spark, data_dir, feature_table)
    output_path = resolve_output_folder(spark, output_dir)
    _resume_search(rows, output_path, search, stop_after)
    return _resume_search(rows, output_path, search, None)


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each logged generation with at least one successful fit."""
    return logs.generation_bests(_load_trials(spark, data_dir)).filter(
        "scored_trials > 0"
    )


def elite_trials(
    spark: SparkSession, data_dir: str, elite_size: int = logs.ELITE_SIZE
) -> DataFrame:
    """Return each logged generation's elite candidates, which would carry over unchanged to the next generation."""
    elites_df = logs.elites(_load_trials(spark, data_dir), elite_size)
    return elites_df.select(
        "search_id",
        "generation",
        "elite_rank",
        "candidate",
        "c",
        "max_iter",
        "cv_accuracy",
    )


def search_progress(
    spark: SparkSession, data_dir: str, patience: int = logs.PATIENCE
) -> DataFrame:
    """Report the best accuracy and early stopping status per generation for each logged search."""
    return _compute_progress(spark, data_dir, patience).selectExpr(
        "search_id",
        "generation",
        "cv_accuracy AS best_accuracy",
        "best_so_far",
        "stalled_generations",
        "should_stop",
        "after_stop",
    )


def search_winners(
    spark: SparkSession, data_dir: str, patience: int = logs.PATIENCE
) -> DataFrame:
    """Return the candidate to refit under early stopping for each logged search.

    Also reports the number of trials that stopping skips and, for comparison, the best accuracy in the full log.
    """
    return logs.winners(_compute_progress(spark, data_dir, patience))


def _load_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.distinct_trials(read_table(spark, data_dir, "search_trials"))


def _compute_progress(spark: SparkSession, data_dir: str, patience: int) -> DataFrame:
    return logs.with_progress(
        logs.generation_bests(_load_trials(spark, data_dir)), patience
    )


def _load_training_rows(
    spark: SparkSession, data_dir: str, feature_table: str | None
) -> DataFrame:
    features_df = inputs.load_or_build_features(
        spark, data_dir, feature_table, inputs.PLACEHOLDER_FORM
    )
    return with_stratified_split(features_df).filter("NOT is_test")


def _resume_search(
    rows: DataFrame, output_path: str, search: SearchSettings, stop_after: int | None
) -> DataFrame:
    spark = rows.sparkSession
    schema = struct(**TRIAL_FIELDS, run_no=INT)
    trial_log = VersionedTable(
        spark, f"{output_path}/search_logs/{_fingerprint(rows, search)}", schema
    )
    logged_rows = trial_log.read().collect()
    trials = [Trial(*row[:-1]) for row in logged_rows]
    run_no = 1 + max((row["run_no"] for row in logged_rows), default=0)
    remaining_generations = (
        None
        if stop_after is None
        else max(stop_after - max(trial_log.versions(), default=0), 0)
    )

    with TrainingSet(rows, "fold") as training_set:
        for generation in islice(
            evolve(training_set, search, trials), remaining_generations
        ):
            trial_log.commit(
                create_small_dataframe(
                    spark, ((*trial, run_no) for trial in generation), schema
                ),
                generation[0].generation,
            )
            trials += generation
        if is_over(trials, search):
            ModelStore(spark, f"{output_path}/models").save(
                TUNED_MODEL, refit(training_set, trials)
            )
    return with_winner(
        trial_log.read().select(
            "generation", "candidate", "run_no", "c", "max_iter", "cv_accuracy"
        ),
        trials,
    )


def _fingerprint(rows: DataFrame, search: SearchSettings) -> str:
    """Return a hash of the training data and search settings that is independent of row order."""
    checksum_expr = (
        f"bit_xor(xxhash64(match_api_id, fold, match_outcome, {', '.join(FEATURES)}))"
    )
    return hashlib.sha256(
        repr((*rows.selectExpr("count(*)", checksum_expr).first(), search)).encode()
    ).hexdigest()[:16]
