"""Online logistic regression on streamed results, with prequential (test-then-train) evaluation.

Training never revisits earlier batches. Their loss is summarised by a quadratic around the previous minimum (the
Laplace approximation), which becomes the penalty for the next fit. This keeps the model close to a full refit while
requiring only a few passes over the new matches.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from touchline.functions.calendar import season
from touchline.functions.outcomes import PROBABILITY_COLUMNS, home_win, log_loss
from touchline.learning.logistic import Fit, Penalty, as_classifier, fit_together, ridge
from touchline.learning.model import Classifier, Scaler
from touchline.learning.scoring import score_with_own_logistic
from touchline.learning.training_set import TrainingSet
from touchline.operators.features import join_team_ratings, with_differences
from touchline.operators.lookup import LookupTable
from touchline.operators.matches import played_matches
from touchline.operators.revision import feature_ledger
from touchline.scratch import materialize
from touchline.sources.schemas import (
    DOUBLE,
    FEATURES,
    INT,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    VECTOR,
    struct,
)
from touchline.sources.tables import create_small_dataframe
from touchline.sources.versioned_table import VersionedTable
from touchline.stores.model_store import ModelStore
from touchline.streaming.features import commit_matches_to_ledger
from touchline.streaming.runner import StreamingTable, start

ONLINE_MODEL = "online_logreg"

# Sort matches with a null date after all seasons.
_SEASON_NULLS_LAST = f"coalesce(season, {2**31 - 1})"

_PREDICTION_SCHEMA = struct(
    match_api_id=LONG,
    batch_no=LONG,
    season=INT,
    learned_rows=LONG,
    match_outcome=INT,
    **dict.fromkeys(PROBABILITY_COLUMNS, DOUBLE),
    prediction=INT,
)
_MODEL_STATE_SCHEMA = struct(
    learned_rows=LONG,
    mean=VECTOR,
    scale=VECTOR,
    centre=VECTOR,
    curvature=ArrayType(VECTOR),
)


class _ModelState(NamedTuple):
    """Training state persisted between batches. The scaler is fitted on the initial matches and never updated."""

    learned_rows: int
    scaler: Scaler
    belief: Penalty

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> _ModelState:
        mean, scale, centre, curvature = (
            np.array(record[name]) for name in _MODEL_STATE_SCHEMA.names[1:]
        )
        return cls(
            record["learned_rows"], Scaler(mean, scale), Penalty(centre, curvature)
        )

    def to_record(self) -> tuple[Any, ...]:
        return self.learned_rows, *(
            array.tolist()
            for array in (self.scaler.mean, self.scaler.scale, *self.belief)
        )

    @property
    def model(self) -> Classifier:
        return as_classifier(self.scaler, self.belief.centre)


def prediction_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the per-match predictions of `start_online_learning_stream`, with the training size in `learned_rows`."""
    return VersionedTable(spark, f"{output_dir}/predictions", _PREDICTION_SCHEMA)


def start_online_learning_stream(
    records_df: DataFrame,
    profiles: LookupTable,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Score each batch, train on it, and save the updated model to the store at `<output_dir>/models`.

    If a batch spans multiple seasons, each is scored by a model updated with the preceding ones. The returned table
    contains evaluation metrics per batch and season.
    """
    spark = records_df.sparkSession
    ledger = feature_ledger(spark, f"{output_dir}/features")
    predictions = prediction_table(spark, output_dir)
    state_table = VersionedTable(spark, f"{output_dir}/memory", _MODEL_STATE_SCHEMA)

    def process_batch(matches_df: DataFrame, batch_id: int) -> None:
        commit_matches_to_ledger(
            ledger, join_team_ratings(matches_df, profiles), batch_id
        )
        features_df = materialize(
            with_differences(ledger.read_version(batch_id))
            .join(matches_df, "match_api_id", "left_semi")
            .select(
                "match_api_id",
                season("match_date").alias("season"),
                "match_outcome",
                *FEATURES,
            )
        )
        state_row = state_table.read_version(batch_id - 1).first() if batch_id else None
        state, prior_state_by_season = _update_model(
            features_df, _ModelState.from_record(state_row) if state_row else None
        )

        predictions.commit(
            _predict(features_df, prior_state_by_season).withColumn(
                "batch_no", F.lit(batch_id).cast(LONG)
            ),
            batch_id,
        )
        state_table.commit(
            create_small_dataframe(
                spark, [state.to_record()] if state else [], _MODEL_STATE_SCHEMA
            ),
            batch_id,
        )
        if state:
            ModelStore(spark, f"{output_dir}/models").save(ONLINE_MODEL, state.model)

    def read_metrics() -> DataFrame:
        return (
            predictions.read()
            .groupBy("batch_no", "season", "learned_rows")
            .agg(
                F.expr("count(*) AS match_count"),
                F.avg(log_loss("match_outcome")).alias("log_loss"),
                F.expr("count_if(prediction = match_outcome) / count(*) AS accuracy"),
                F.avg(home_win("match_outcome")).alias("home_win_share"),
            )
        )

    return StreamingTable(
        [
            start(
                played_matches(records_df),
                f"{output_dir}/checkpoint",
                process_batch,
                trigger_interval,
            )
        ],
        read_metrics,
    )


def _update_model(
    features_df: DataFrame, state: _ModelState | None
) -> tuple[_ModelState | None, dict[int, _ModelState]]:
    """Train on a batch, returning the final model state and the state before each season."""
    with TrainingSet(features_df, _SEASON_NULLS_LAST) as training_set:
        seasons = sorted(training_set.parts)
        if not seasons:
            return state, {}
        # The first matches may lack an outcome class, whose intercept would diverge to -inf without regularisation.
        state = state or _ModelState(
            0, training_set.profiles[seasons[0]].scaler(), ridge(on_intercepts=True)
        )
        fits = [
            Fit(state.scaler, frozenset(seasons[: i + 1]), penalty=state.belief)
            for i in range(len(seasons))
        ]
        updated_states = [
            _ModelState(
                state.learned_rows + fit_result.train.rows,
                state.scaler,
                fit_result.as_penalty,
            )
            for fit_result in fit_together(training_set, fits)
        ]
    return updated_states[-1], dict(zip(seasons, [state, *updated_states]))


def _predict(
    features_df: DataFrame, prior_state_by_season: Mapping[int, _ModelState]
) -> DataFrame:
    spark = features_df.sparkSession
    model_records = (
        state.model.to_record(str(season_key))
        for season_key, state in prior_state_by_season.items()
    )
    training_sizes = (
        (str(season_key), state.learned_rows)
        for season_key, state in prior_state_by_season.items()
    )
    routed_df = features_df.withColumn(
        "model_name", F.expr(f"string({_SEASON_NULLS_LAST})")
    )
    size_lookup = LookupTable.of(
        create_small_dataframe(
            spark, training_sizes, struct(model_name=STRING, learned_rows=LONG)
        )
    )
    routed_df = size_lookup.attach(routed_df, "model_name")
    return score_with_own_logistic(
        routed_df,
        create_small_dataframe(spark, model_records, TABLE_SCHEMAS["saved_models"]),
    )
