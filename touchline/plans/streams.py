"""Streaming jobs that read input tables as file streams, each writing to a subdirectory named after the job.

By default, a job processes all new files, returns its output table and stops. Rerunning with the same `output_dir`
resumes from the checkpoint. The final table is independent of arrival order, batch sizes and restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.learning.scoring import ModelRouter
from touchline.plans import inputs
from touchline.scratch import resolve_output_folder, tidy
from touchline.sources.tables import read_table, stream_table
from touchline.streaming.answers import start_request_stream
from touchline.streaming.features import start_feature_stream
from touchline.streaming.feed import start_feed_stream
from touchline.streaming.monitoring import start_accuracy_stream
from touchline.streaming.online_model import start_online_learning_stream
from touchline.streaming.records import (
    start_head_to_head_stream,
    start_team_form_stream,
    start_team_strength_stream,
)


@dataclass(frozen=True)
class TriggerOptions:
    """`files_per_batch` limits micro-batch size. A trigger interval `every` (e.g. "1 minute") keeps the job running."""

    files_per_batch: int | None = None
    every: str | None = None


def stream_match_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Upsert the latest state of each match from the live results feed, and quarantine invalid messages."""
    updates_df = stream_table(spark, data_dir, "match_updates", pace.files_per_batch)
    return start_feed_stream(
        updates_df,
        f"{resolve_output_folder(spark, output_dir)}/stream_match_upsert",
        pace.every,
    ).wait()


@tidy
def stream_match_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Incrementally update the feature table, recomputing rows affected by late-arriving matches."""
    matches_df = stream_table(spark, data_dir, "match_records", pace.files_per_batch)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_match_features"
    return start_feature_stream(
        matches_df, inputs.profiles(spark, data_dir, named=True), job_dir, pace.every
    ).wait()


def stream_team_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain each team's average goals over its last ten matches and points from its last five."""
    matches_df = stream_table(spark, data_dir, "match_records", pace.files_per_batch)
    return start_team_form_stream(
        matches_df,
        f"{resolve_output_folder(spark, output_dir)}/stream_team_form",
        pace.every,
    ).wait()


def stream_head_to_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain running head-to-head statistics for each (home team, away team) pair."""
    matches_df = stream_table(spark, data_dir, "match_records", pace.files_per_batch)
    return start_head_to_head_stream(
        matches_df,
        f"{resolve_output_folder(spark, output_dir)}/stream_head_to_head",
        pace.every,
    ).wait()


def stream_team_strength(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Update team strength ratings, enriched with team names, as tactics assessments arrive."""
    attributes_df = stream_table(
        spark, data_dir, "team_attributes", pace.files_per_batch
    )
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_team_strength"
    return start_team_strength_stream(
        attributes_df, read_table(spark, data_dir, "teams"), job_dir, pace.every
    ).wait()


@tidy
def stream_what_if_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
    model_store: str | None = None,
) -> DataFrame:
    """Score incoming what-if requests, write each prediction exactly once, and maintain daily totals per model."""
    router = ModelRouter(inputs.saved_models(spark, data_dir, model_store).table())
    requests_df = stream_table(spark, data_dir, "scenarios", pace.files_per_batch)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_what_if_scoring"
    return start_request_stream(requests_df, router, job_dir, pace.every).wait()


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Monitor each model's monthly accuracy against a baseline that always predicts a home win."""
    forecasts_df = stream_table(spark, data_dir, "forecasts", pace.files_per_batch)
    matches_df = stream_table(spark, data_dir, "match_records", pace.files_per_batch)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_forecast_accuracy"
    return start_accuracy_stream(forecasts_df, matches_df, job_dir, pace.every).wait()


@tidy
def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Train a logistic model online on streamed results, and report prequential (test-then-train) metrics.

    Returns one row per batch and season. Unlike the other streaming jobs, the output depends on arrival order.
    """
    matches_df = stream_table(spark, data_dir, "match_records", pace.files_per_batch)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/stream_model_refresh"
    return start_online_learning_stream(
        matches_df, inputs.profiles(spark, data_dir), job_dir, pace.every
    ).wait()
