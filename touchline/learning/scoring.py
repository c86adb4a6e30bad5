"""Model scoring. Each scoring function adds `p_away`, `p_draw`, `p_home` and `prediction` to a DataFrame of features.

Logistic models run as native column expressions. Neural networks have thousands of weights, so they use NumPy on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from touchline.functions.numbers import double_literal
from touchline.functions.outcomes import (
    OUTCOMES,
    PROBABILITY_COLUMNS,
    most_likely_outcome,
)
from touchline.learning.model import Classifier
from touchline.learning.scaling import standardised_feature_exprs
from touchline.learning.training_set import feature_matrix
from touchline.operators.lookup import LookupTable
from touchline.parallel import run_concurrently
from touchline.scratch import materialize
from touchline.settings import TASK_ROWS
from touchline.sources.schemas import DOUBLE, FEATURES, struct

# Maximum number of models inlined into a query plan as literals.
_MODELS_PER_PLAN = 16
_IS_NETWORK = "size(layers) > 1"
_SCORE_NAMES = ["away", "draw", "home"]
_SCORES = struct(**dict.fromkeys(_SCORE_NAMES, DOUBLE))


def score(rows: DataFrame, model: Classifier) -> DataFrame:
    return _with_prediction(rows.withColumn("_scores", _scores(model)))


def score_with_models(rows: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Score with every model in a single scan, returning one row per input row and `model_name`."""
    score_exprs = {
        f"_scores_{i}": _scores(model) for i, model in enumerate(models.values())
    }
    stack_args = [
        column
        for name, score_column in zip(models, score_exprs)
        for column in (F.lit(name), F.col(score_column))
    ]
    unpivot_expr = F.stack(F.lit(len(models)), *stack_args).alias(
        "model_name", "_scores"
    )
    return _with_prediction(
        rows.withColumns(score_exprs).select(*rows.columns, unpivot_expr)
    )


def score_with_model_table(rows: DataFrame, models_df: DataFrame) -> DataFrame:
    """Like `score_with_models`, but for a model table of any size. Plan size and scan count stay bounded."""
    head_records = models_df.head(_MODELS_PER_PLAN + 1)
    if 0 < len(head_records) <= _MODELS_PER_PLAN:
        return score_with_models(
            rows,
            {
                record["model_name"]: Classifier.from_record(record)
                for record in head_records
            },
        )
    num_blocks = 1 + models_df.count() // _MODELS_PER_PLAN
    model_blocks = LookupTable.of(
        models_df.selectExpr(
            "model_name", f"pmod(xxhash64(model_name), {num_blocks}) AS _block"
        )
    )
    cross_joined_df = model_blocks.attach(
        rows.withColumn("_block", F.expr(f"explode(sequence(0L, {num_blocks - 1}))")),
        "_block",
    )
    return (
        ModelRouter(models_df).score(cross_joined_df.drop("_block")).drop("has_model")
    )


def score_with_own_logistic(rows: DataFrame, models_df: DataFrame) -> DataFrame:
    """Score each row with the logistic model matching its `model_name`. Supports any number of models."""
    joined_df = LookupTable.of(_fold_scalers_into_weights(models_df)).attach(
        rows, "model_name"
    )
    return _with_prediction(
        joined_df.select(*rows.columns, _linear_scores().alias("_scores"))
    )


class ModelRouter:
    """Scores each row with the model matching its `model_name`, from a model table of any size."""

    def __init__(self, models_df: DataFrame) -> None:
        self._weights, self._networks = run_concurrently(
            models_df.sparkSession,
            lambda: LookupTable.of(_fold_scalers_into_weights(models_df)),
            lambda: LookupTable.of(models_df.filter(_IS_NETWORK)),
        )
        self._loaded = None
        if self._networks.is_small:
            self._loaded = {
                row["model_name"]: Classifier.from_record(row)
                for row in self._networks.table.collect()
            }

    def score(self, rows: DataFrame, condition: str = "true") -> DataFrame:
        """Score rows and add `has_model`. The prediction is null if the model is missing or the SQL `condition` is not met.

        Only matching rows that need a neural network are sent to Python. `rows` is scanned twice and must have no duplicates.
        """
        joined_df = self._weights.attach(rows, "model_name", "left")
        needs_network = F.expr(f"(_is_network AND ({condition})) <=> true")
        scored_df = joined_df.filter(~needs_network).select(
            *rows.columns,
            F.when(F.expr(condition), _linear_scores()).alias("_scores"),
            F.expr("_is_network IS NOT NULL AS has_model"),
        )
        if self._loaded != {}:
            score_with_networks = (
                self._bring_rows_to_models
                if self._loaded is None
                else self._bring_models_to_rows
            )
            network_scored_df = score_with_networks(
                joined_df.filter(needs_network).select(*rows.columns)
            )
            scored_df = scored_df.unionByName(
                network_scored_df.withColumn("has_model", F.lit(True))
            )
        return _with_prediction(scored_df)

    def _bring_models_to_rows(self, rows: DataFrame) -> DataFrame:
        models = self._loaded

        @F.arrow_udf(_SCORES)
        def scores_udf(*columns: pa.Array) -> pa.Array:
            return _routed_scores(
                pa.table(list(columns), ["model_name", *FEATURES]), models
            )

        return rows.withColumn("_scores", scores_udf("model_name", *FEATURES))

    def _bring_rows_to_models(self, rows: DataFrame) -> DataFrame:
        """Score with a salted cogroup, replicating each model once per task-sized bucket of its rows."""
        join_key = F.struct("model_name").alias("_route")
        keyed_df = materialize(rows).select("*", join_key)
        num_buckets = F.expr(
            f"ceil(count(*) / {TASK_ROWS.of(rows.sparkSession)}) AS _shares"
        )
        bucket_counts = LookupTable.of(keyed_df.groupBy("_route").agg(num_buckets))
        salt = F.pmod(F.xxhash64(*rows.columns), "_shares").alias("_salt")
        salted_df = bucket_counts.attach(keyed_df, "_route").select(*rows.columns, salt)
        replicated_models_df = bucket_counts.attach(
            self._networks.table.select("*", join_key), "_route"
        )
        replicated_models_df = replicated_models_df.withColumn(
            "_salt", F.expr("explode(sequence(0L, _shares - 1))")
        )

        def score_bucket(bucket: pa.Table, model: pa.Table) -> pa.Table:
            models = {
                record["model_name"]: Classifier.from_record(record)
                for record in model.to_pylist()
            }
            return bucket.append_column("_scores", _routed_scores(bucket, models))

        cogrouped = salted_df.groupBy("model_name", "_salt").cogroup(
            replicated_models_df.groupBy("model_name", "_salt")
        )
        schema = StructType([*salted_df.schema.fields, StructField("_scores", _SCORES)])
        return cogrouped.applyInArrow(score_bucket, schema).drop("_salt")


def _scores(model: Classifier) -> Column:
    if len(model.layers) == 1:
        feature_exprs = standardised_feature_exprs(model.scaler).values()
        return _score_struct(
            " + ".join(
                [
                    double_literal(bias),
                    *(
                        f"{double_literal(w)} * {z}"
                        for w, z in zip(weights, feature_exprs)
                    ),
                ]
            )
            for weights, bias in zip(*model.layers[0])
        )

    @F.arrow_udf(_SCORES)
    def network_scores_udf(*columns: pa.Array) -> pa.Array:
        scores = model.scores(feature_matrix(pa.table(list(columns), list(FEATURES))))
        return pa.StructArray.from_arrays(list(scores.T), _SCORE_NAMES)

    return network_scores_udf(*FEATURES)


def _fold_scalers_into_weights(models_df: DataFrame) -> DataFrame:
    """Fold each scaler into its model's weights, reducing scoring to three dot products. Neural networks get nulls."""
    coefficients = {
        f"_slope_{k}_{i}": f"if({_IS_NETWORK}, NULL, layers[0].weights[{k}][{i}] / feature_scale[{i}])"
        for k in OUTCOMES
        for i in range(len(FEATURES))
    }
    means = [f"feature_mean[{i}]" for i in range(len(FEATURES))]
    intercepts = {
        f"_offset_{k}": f"get(layers[0].bias, {k}) - ({_dot_product_sql(k, means)})"
        for k in OUTCOMES
    }
    columns = {"_is_network": _IS_NETWORK} | coefficients | intercepts
    return models_df.selectExpr(
        "model_name",
        *(f"{expression} AS {name}" for name, expression in columns.items()),
    )


def _linear_scores() -> Column:
    return _score_struct(
        f"_offset_{k} + {_dot_product_sql(k, FEATURES)}" for k in OUTCOMES
    )


def _dot_product_sql(outcome: int, values: Iterable[str]) -> str:
    return " + ".join(
        f"_slope_{outcome}_{i} * {value}" for i, value in enumerate(values)
    )


def _score_struct(expressions: Iterable[str]) -> Column:
    return F.struct(
        *(
            F.expr(f"{expression} AS {name}")
            for expression, name in zip(expressions, _SCORE_NAMES)
        )
    )


def _routed_scores(rows: pa.Table, models: Mapping[str, Classifier]) -> pa.Array:
    encoded_names = (
        rows["model_name"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    codes = encoded_names.indices.to_numpy()
    features = feature_matrix(rows)
    scores = np.zeros((len(rows), len(OUTCOMES)))
    null_mask = np.ones(len(rows), dtype=bool)
    for code, name in enumerate(encoded_names.dictionary.to_pylist()):
        if name in models:
            model_mask = codes == code
            scores[model_mask] = models[name].scores(features[model_mask])
            null_mask[model_mask] = False
    return pa.StructArray.from_arrays(
        [pa.array(column, mask=null_mask) for column in scores.T], _SCORE_NAMES
    )


def _with_prediction(rows: DataFrame) -> DataFrame:
    """Replace `_scores` with softmax probabilities and a prediction. Subtract the max score first to avoid overflow."""
    passthrough_cols = [column for column in rows.columns if column != "_scores"]
    max_score = f"greatest({', '.join(f'_scores.{name}' for name in _SCORE_NAMES)})"
    odds_cols = [f"_odds_{name}" for name in _SCORE_NAMES]
    return (
        rows.selectExpr(
            *passthrough_cols,
            *(
                f"exp(_scores.{name} - {max_score}) AS {o}"
                for name, o in zip(_SCORE_NAMES, odds_cols)
            ),
        )
        .selectExpr(
            *passthrough_cols,
            *(
                f"{o} / ({' + '.join(odds_cols)}) AS {p}"
                for o, p in zip(odds_cols, PROBABILITY_COLUMNS)
            ),
        )
        .withColumn("prediction", most_likely_outcome())
    )
