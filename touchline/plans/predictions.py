"""Batch scoring jobs that apply saved models to real matches and what-if scenarios.

`model_store` is the model store path, e.g. a training job's `models` directory. It defaults to the `saved_models`
input table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.outcomes import (
    OUTCOME_NAMES,
    OUTCOMES,
    PROBABILITY_COLUMNS,
    outcome_counts,
    outcome_name,
)
from touchline.learning.explanations import compute_shapley_effects
from touchline.learning.scoring import (
    ModelRouter,
    score,
    score_with_model_table,
    score_with_models,
)
from touchline.operators import scenarios
from touchline.operators.features import join_team_ratings, with_features
from touchline.operators.lookup import LookupTable
from touchline.operators.matches import all_matches
from touchline.operators.outlook import project_season_points
from touchline.plans import inputs
from touchline.scratch import materialize, resolve_output_folder, tidy
from touchline.sources.schemas import (
    DOUBLE,
    FEATURES,
    INT,
    LONG,
    MATCH_FIELDS,
    STRING,
    struct,
)
from touchline.sources.tables import read_table, read_table_at, table_path
from touchline.stores.model_store import BASELINE_MODEL, GLOBAL_MODELS, ModelStore
from touchline.stores.named_table import NamePartitionedTable

_MATCH_PREDICTION = struct(
    model_name=STRING,
    match_api_id=LONG,
    match_outcome=INT,
    **dict.fromkeys(PROBABILITY_COLUMNS, DOUBLE),
    prediction=INT,
)


def score_scenarios(
    spark: SparkSession, scenario_table: str, model_store: str
) -> DataFrame:
    """Score the what-if scenarios in `scenario_table` with models from `model_store`; see `what_if_scoring`."""
    router = ModelRouter(ModelStore(spark, model_store).table())
    scenarios_df = read_table_at(spark, scenario_table, "scenarios").select(
        "scenario_id", "model_name", *FEATURES
    )
    scored_df = scenarios.with_scenario_status(
        router.score(scenarios_df.distinct(), scenarios.WITHIN_RANGES)
    )
    return scored_df.select(
        "scenario_id", "model_name", "status", *PROBABILITY_COLUMNS, "predicted_outcome"
    )


def what_if_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each what-if scenario with its requested model, or report why it was rejected.

    `status` is 'unknown_model', 'missing_value', 'out_of_range' or 'ok', in that order of precedence.
    """
    return score_scenarios(
        spark, table_path(data_dir, "scenarios"), table_path(data_dir, "saved_models")
    )


def what_if_explanations(
    spark: SparkSession, data_dir: str, model_store: str | None = None
) -> DataFrame:
    """Compute feature attributions for each valid scenario's probabilities, with the default inputs as the baseline.

    The attributions are Shapley values, so they sum to the scenario's total difference from the baseline.
    """
    router = ModelRouter(inputs.saved_models(spark, data_dir, model_store).table())
    scenarios_df = scenarios.valid_scenarios(
        read_table(spark, data_dir, "scenarios"), "model_name"
    )
    return compute_shapley_effects(
        scenarios_df, ["scenario_id", "model_name"], router, scenarios.DEFAULT_INPUTS
    )


def predict_scenarios(
    spark: SparkSession,
    data_dir: str,
    model_store: str | None = None,
    model: str = BASELINE_MODEL,
) -> DataFrame:
    """Score every valid scenario with `model`, ignoring the scenario's own `model_name`."""
    classifier = inputs.saved_models(spark, data_dir, model_store).load(model)
    scored_df = score(
        scenarios.valid_scenarios(read_table(spark, data_dir, "scenarios")), classifier
    )
    return scored_df.select(
        "scenario_id",
        *PROBABILITY_COLUMNS,
        outcome_name("prediction").alias("predicted_outcome"),
    )


def what_if_probability_rows(
    spark: SparkSession,
    data_dir: str,
    model_store: str | None = None,
    models: Sequence[str] = GLOBAL_MODELS,
) -> DataFrame:
    """Compare model probabilities in long format, with one row per valid scenario, model and outcome."""
    classifiers = inputs.saved_models(spark, data_dir, model_store).load_each(*models)
    scenarios_df = scenarios.valid_scenarios(read_table(spark, data_dir, "scenarios"))
    scenario_window = Window.partitionBy("scenario_id")
    models_agree = F.min("prediction").over(scenario_window) == F.max(
        "prediction"
    ).over(scenario_window)
    stack_args = ", ".join(
        f"'{OUTCOME_NAMES[k]}', {PROBABILITY_COLUMNS[k]}, prediction = {k}"
        for k in OUTCOMES
    )
    return (
        score_with_models(scenarios_df, classifiers)
        .withColumn("models_agree", models_agree)
        .selectExpr(
            "scenario_id",
            "model_name",
            f"stack({len(OUTCOMES)}, {stack_args}) AS (outcome_name, probability, is_most_likely)",
            "models_agree",
        )
    )


def what_if_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_store: str | None = None,
    models: Sequence[str] = GLOBAL_MODELS,
) -> DataFrame:
    """Score the full scenario grid, write it to `what_if_grid`, and aggregate by model and rating difference."""
    classifiers = inputs.saved_models(spark, data_dir, model_store).load_each(*models)
    scored_df = score_with_models(scenarios.build_scenario_grid(spark), classifiers)
    grid_table = NamePartitionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/what_if_grid",
        scored_df.schema,
    )
    grid_table.replace(scored_df)
    mean_exprs = (
        F.expr(f"avg({column}) AS mean_{column}") for column in PROBABILITY_COLUMNS
    )
    return (
        grid_table.read(models)
        .groupBy("model_name", "rating_difference")
        .agg(*outcome_counts("prediction"), *mean_exprs)
    )


@tidy
def score_match_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_store: str | None = None,
    feature_table: str | None = None,
) -> DataFrame:
    """Score every played match with every saved model and write to `predictions`, partitioned by model name."""
    models = inputs.saved_models(spark, data_dir, model_store).checked_table()
    name_lookup = LookupTable.of(models.select("model_name"))
    predictions_table = NamePartitionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/predictions",
        _MATCH_PREDICTION,
    )
    features_df = inputs.load_or_build_features(spark, data_dir, feature_table).select(
        *inputs.LABELLED_FEATURES
    )
    predictions_table.replace(
        score_with_model_table(features_df, models), name_lookup.table
    )
    return name_lookup.attach(predictions_table.read(), "model_name", "left_semi")


def upcoming_match_predictions(
    spark: SparkSession,
    data_dir: str,
    model_store: str | None = None,
    model: str = BASELINE_MODEL,
) -> DataFrame:
    """Predict the outcome of each unplayed match using features from prior played matches."""
    classifier = inputs.saved_models(spark, data_dir, model_store).load(model)
    upcoming_df = _build_all_features(spark, data_dir, named=True).filter(
        "match_outcome IS NULL"
    )
    return score(upcoming_df, classifier).select(
        "match_api_id",
        "match_date",
        "home_team",
        "away_team",
        *FEATURES[1:],
        *PROBABILITY_COLUMNS,
        outcome_name("prediction").alias("predicted_outcome"),
    )


def season_points_outlook(
    spark: SparkSession,
    data_dir: str,
    model_store: str | None = None,
    model: str = BASELINE_MODEL,
) -> DataFrame:
    """Project each team's final points per season, with a 90% interval, from actual results and predictions."""
    classifier = inputs.saved_models(spark, data_dir, model_store).load(model)
    scored_df = score(_build_all_features(spark, data_dir), classifier)
    return project_season_points(
        materialize(
            scored_df.select(
                "match_api_id", *MATCH_FIELDS, "match_outcome", *PROBABILITY_COLUMNS
            )
        )
    )


def _build_all_features(
    spark: SparkSession, data_dir: str, named: bool = False
) -> DataFrame:
    """Build features for both played and unplayed matches."""
    matches_df = all_matches(read_table(spark, data_dir, "match_records"))
    return with_features(
        join_team_ratings(matches_df, inputs.profiles(spark, data_dir, named)),
        has_unplayed=True,
    )
