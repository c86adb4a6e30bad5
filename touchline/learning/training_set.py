"""Cached labelled training data for iterative model fitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.errors import NotEnoughDataError
from touchline.functions.draws import SHUFFLING, draw
from touchline.functions.outcomes import OUTCOME_NAMES
from touchline.learning.scaling import DatasetProfile, profile_subsets
from touchline.settings import DIRECT_SUM_TASKS
from touchline.sources.schemas import FEATURES

_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 2_000_000


class Batch(NamedTuple):
    """A batch of training rows, typically a few thousand, that a task processes at once."""

    parts: np.ndarray
    features: np.ndarray
    outcomes: np.ndarray


class TrainingSet:
    """Features and outcomes, cached on the executors for the duration of a `with` block.

    The SQL expression `part` assigns each row a subset id, such as a fold or season, so that multiple models can train
    on different subsets in one pass. `stored` must be a scan of a stored table, so that partitions can be recomputed
    from that table alone if an executor is lost.

    If `rows_per_batch` is set, rows are shuffled into batches of about that size, with membership and order determined
    only by the match ids. Otherwise the partitioning of the scan is preserved.
    """

    def __init__(
        self, stored: DataFrame, part: str = "0", rows_per_batch: int | None = None
    ) -> None:
        self.spark = stored.sparkSession
        self.stored = stored
        self.profiles = profile_subsets(stored, part)
        row_count = sum(profile.rows for profile in self.profiles.values())
        target_tasks = min(
            math.ceil(row_count / _FEWEST_ROWS_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        self.tasks = max(1, target_tasks, math.ceil(row_count / _MOST_ROWS_PER_TASK))
        columns = (f"int({part}) AS part", "match_outcome", *FEATURES)
        # Cache serialized batches to avoid per-row conversion on every pass, which costs more than the aggregation.
        if rows_per_batch is None:
            self._blocks = stored.selectExpr(*columns).mapInArrow(
                _pack_unsorted_batches, "block binary"
            )
            return
        batches = max(1, math.ceil(row_count / rows_per_batch))
        shuffle_key = draw(SHUFFLING, "match_api_id")
        batched_df = stored.select(
            *map(F.expr, columns), shuffle_key.alias("draw")
        ).withColumn("batch", F.expr(f"int(pmod(draw, {batches}))"))
        by_batch = batched_df.repartitionById(
            min(self.tasks, batches), "batch"
        ).groupBy("batch")
        self._blocks = by_batch.applyInArrow(_pack_sorted_batch, "block binary")

    def __enter__(self) -> TrainingSet:
        self._blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    @property
    def parts(self) -> frozenset[int]:
        return frozenset(self.profiles)

    def profile(self, parts: Iterable[int] | None = None) -> DatasetProfile:
        return DatasetProfile.pooled(
            self.profiles[part]
            for part in sorted(self.parts if parts is None else parts)
        )

    def has_every_outcome(self, parts: Iterable[int]) -> bool:
        available_parts = self.parts.intersection(parts)
        return bool(available_parts) and bool(
            self.profile(available_parts).outcome_rows.all()
        )

    def require_each_outcome(self, min_count: int) -> None:
        counts = (
            self.profile().outcome_rows if self.profiles else [0] * len(OUTCOME_NAMES)
        )
        for name, count in zip(OUTCOME_NAMES, counts):
            if count < min_count:
                raise NotEnoughDataError(
                    f"Cannot fit: the outcome {name} has {count} matches and needs {min_count}"
                )

    def total(
        self, summarise: Callable[[Iterator[Batch]], np.ndarray], size: int
    ) -> np.ndarray:
        """Reduce each partition's batches to a vector of length `size` and sum the vectors, in a single pass."""

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vector = summarise(
                _unpack(block) for batch in batches for block in batch["block"]
            )
            indices = np.flatnonzero(vector)
            yield pa.record_batch(
                {"places": [indices.astype(np.int32)], "values": [vector[indices]]}
            )

        sums_df = self._blocks.mapInArrow(
            summarise_partition, "places array<int>, values array<double>"
        )
        if self.tasks > DIRECT_SUM_TASKS.of(self.spark):
            entries_df = sums_df.selectExpr(
                "inline(arrays_zip(places, values)) AS (place, value)"
            )
            totals_df = entries_df.groupBy("place").agg(F.expr("sum(value) AS value"))
            sums_df = totals_df.selectExpr(
                "array(place) AS places", "array(value) AS values"
            )
        indices, values = (
            column.combine_chunks().flatten().to_numpy()
            for column in sums_df.toArrow().columns
        )
        return np.bincount(indices, values, size)


def _pack_unsorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"block": [_pack(batch)]})


def _pack_sorted_batch(batch: pa.Table) -> pa.Table:
    return pa.table(
        {"block": [_pack(batch.sort_by("draw").drop_columns(["draw", "batch"]))]}
    )


def _pack(batch: pa.RecordBatch | pa.Table) -> bytes:
    return np.array([column.to_numpy() for column in batch.columns], float).tobytes()


def _unpack(block: pa.BinaryScalar) -> Batch:
    columns = np.frombuffer(block.as_buffer()).reshape(2 + len(FEATURES), -1)
    return Batch(columns[0].astype(int), columns[2:].T, columns[1].astype(int))


def feature_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return a float64 matrix with one row of five features per match. Nulls become NaN."""
    return np.array([np.asarray(batch[feature]) for feature in FEATURES], dtype=float).T
