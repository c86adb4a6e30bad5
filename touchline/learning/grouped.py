"""Train one baseline model per group, for any number and size of groups."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.learning.logistic import Fit, fit_in_memory, fit_together
from touchline.learning.training_set import TrainingSet, feature_matrix
from touchline.operators.lookup import LookupTable
from touchline.scratch import materialize, create_temp_folder
from touchline.settings import TASK_ROWS
from touchline.sources.schemas import FEATURES, INT, STRING, TABLE_SCHEMAS, struct
from touchline.sources.tables import create_small_dataframe

_MODEL_SCHEMA = TABLE_SCHEMAS["saved_models"]
_ARROW_MODEL_SCHEMA = to_arrow_schema(_MODEL_SCHEMA)

# Approximate number of large groups trained in the same passes. Bounds the weights and partial sums held at once.
MAX_LARGE_GROUPS_PER_BATCH = 2000

_MODELS_PER_BATCH = 1000


def fit_grouped_models(
    materialized_df: DataFrame, group_sizes_df: DataFrame
) -> DataFrame:
    """Fit a scaler and model per `model_name` and return the materialized table. Each group must contain every outcome.

    `group_sizes_df` holds each group's `train_rows` count. Groups small enough for one task are trained in memory, in
    parallel. Larger groups are never collected: like the global model, they are trained in distributed passes.
    """
    spark = materialized_df.sparkSession
    train_df = materialized_df.select("model_name", "match_outcome", *FEATURES)
    large_groups = LookupTable.of(
        group_sizes_df.where(f"train_rows > {TASK_ROWS.of(spark)}").select("model_name")
    )
    output_dir = create_temp_folder(spark, "models")

    small_groups_df = large_groups.attach(
        train_df, "model_name", "left_anti"
    ).repartition("model_name")
    models_df = small_groups_df.sortWithinPartitions("model_name").mapInArrow(
        _fit_small_groups, _MODEL_SCHEMA
    )
    models_df.write.mode("append").parquet(output_dir)
    for model_names, batch_df in _batch_large_groups(large_groups, train_df):
        _fit_large_groups(batch_df, model_names).write.mode("append").parquet(
            output_dir
        )
    return spark.read.schema(_MODEL_SCHEMA).parquet(output_dir)


def _batch_large_groups(
    large_groups: LookupTable, train_df: DataFrame
) -> Iterator[tuple[list[str], DataFrame]]:
    """Hash-partition the large groups into batches, yielding each batch's model names and a partition-pruned scan."""
    num_batches = math.ceil(large_groups.table.count() / MAX_LARGE_GROUPS_PER_BATCH)
    if not num_batches:
        return
    batch_id_expr = F.expr(f"pmod(xxhash64(model_name), {num_batches})")
    large_groups_df = large_groups.attach(
        train_df, "model_name", "left_semi"
    ).withColumn("turn", batch_id_expr)
    partitioned_df = materialize(large_groups_df, partition_by=["turn"])
    for batch_id in range(num_batches):
        yield [
            name
            for (name,) in large_groups.table.where(batch_id_expr == batch_id).collect()
        ], partitioned_df.where(f"turn = {batch_id}")


def _fit_small_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit groups sorted by `model_name`. They are batched because a Python round trip costs more than a small fit."""

    def iter_model_records() -> Iterator[tuple]:
        for name, slices in groupby(_iter_group_slices(batches), itemgetter(0)):
            _, features, outcomes = zip(*slices)
            yield fit_in_memory(
                np.concatenate(features), np.concatenate(outcomes)
            ).to_record(name)

    for records in batched(iter_model_records(), _MODELS_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*records))), schema=_ARROW_MODEL_SCHEMA
        )


def _iter_group_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield the name, features and outcomes of each contiguous run of the same `model_name` within a batch."""
    for batch in batches:
        encoded_names = pc.run_end_encode(batch["model_name"])
        run_ends = encoded_names.run_ends.to_pylist()
        features = feature_matrix(batch)
        outcomes = batch["match_outcome"].to_numpy()
        for name, start, end in zip(
            encoded_names.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield name, features[start:end], outcomes[start:end]


def _fit_large_groups(train_df: DataFrame, model_names: list[str]) -> DataFrame:
    spark = train_df.sparkSession
    group_ids_df = F.broadcast(
        create_small_dataframe(
            spark, enumerate(model_names), struct(part=INT, model_name=STRING)
        )
    )
    with TrainingSet(train_df.join(group_ids_df, "model_name"), "part") as training_set:
        fit_specs = [
            Fit(training_set.profiles[group_id].scaler(), frozenset({group_id}))
            for group_id in range(len(model_names))
        ]
        results = fit_together(training_set, fit_specs)
    return create_small_dataframe(
        spark,
        (result.model.to_record(name) for name, result in zip(model_names, results)),
        _MODEL_SCHEMA,
    )
