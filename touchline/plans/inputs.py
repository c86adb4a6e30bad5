"""Input loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import features
from touchline.operators.lookup import LookupTable
from touchline.operators.matches import played_matches
from touchline.scratch import DENSE_PARQUET, materialize
from touchline.sources.schemas import FEATURES
from touchline.sources.tables import read_table, read_table_at, table_path
from touchline.stores.model_store import ModelStore

# Modes for `form_difference`: the actual difference in recent points, or placeholder noise.
POINTS_FORM = "points"
PLACEHOLDER_FORM = "placeholder"
# The only columns required to train and evaluate a model.
LABELLED_FEATURES = ("match_api_id", *FEATURES, "match_outcome")


def load_played_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return played_matches(read_table(spark, data_dir, "match_records"))


def profiles(spark: SparkSession, data_dir: str, named: bool = False) -> LookupTable:
    """Build the team ratings lookup. The teams table is read only if `named` is set; otherwise names are null."""
    teams_df = read_table(spark, data_dir, "teams") if named else None
    return features.build_team_profiles(
        read_table(spark, data_dir, "team_attributes"), teams_df
    )


def load_rated_matches(
    spark: SparkSession, data_dir: str, named: bool = False
) -> DataFrame:
    """Load the matches eligible for the feature table, skipping the expensive history features."""
    return features.join_team_ratings(
        load_played_matches(spark, data_dir), profiles(spark, data_dir, named)
    )


def compute_features(
    spark: SparkSession,
    data_dir: str,
    form_mode: str = POINTS_FORM,
    named: bool = False,
) -> DataFrame:
    """Build the feature DataFrame. It is not materialized, so every action recomputes it."""
    if form_mode not in (POINTS_FORM, PLACEHOLDER_FORM):
        raise ValueError(
            f"Unknown form {form_mode!r}: use {POINTS_FORM!r} or {PLACEHOLDER_FORM!r}"
        )
    features_df = features.build_match_features(
        load_played_matches(spark, data_dir), profiles(spark, data_dir, named)
    )
    features_df = features_df.select(*features.FEATURE_TABLE_COLUMNS)
    return (
        features_df
        if form_mode == POINTS_FORM
        else features.with_placeholder_form(features_df)
    )


def load_or_build_features(
    spark: SparkSession,
    data_dir: str,
    feature_table: str | None,
    form_mode: str = POINTS_FORM,
    named: bool = False,
    lean: bool = False,
) -> DataFrame:
    """Load the complete rows of `feature_table` as is or, if it is None, build and materialize features for reuse.

    If `lean` is set, select only `LABELLED_FEATURES`, and minimize shuffle and storage size when building.
    """
    columns, write_options = (
        (LABELLED_FEATURES, DENSE_PARQUET)
        if lean
        else (features.FEATURE_TABLE_COLUMNS, {})
    )
    if feature_table is None:
        return materialize(
            compute_features(spark, data_dir, form_mode, named).select(*columns),
            **write_options,
        )
    stored_df = read_table_at(spark, feature_table, "match_features").select(
        *features.FEATURE_TABLE_COLUMNS
    )
    return features.drop_incomplete(stored_df).select(*columns)


def materialize_for_training(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the match id, features, label and `extra_columns` to avoid expensive recomputation on each read."""
    return materialize(df.select(*LABELLED_FEATURES, *extra_columns))


def saved_models(
    spark: SparkSession, data_dir: str, model_store: str | None = None
) -> ModelStore:
    """Open `model_store` (e.g. a training job's `models` directory), defaulting to the `saved_models` input table."""
    return ModelStore(spark, model_store or table_path(data_dir, "saved_models"))
