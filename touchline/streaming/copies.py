"""Stream deduplication with map-side pre-aggregation."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

_BATCHES_PER_CHUNK = 16


def pre_aggregate_duplicates(stream_df: DataFrame) -> DataFrame:
    """Combine identical rows within each chunk of a partition, storing their count in `copies`.

    Streaming deduplication and joins shuffle their input without partial aggregation, so every row of a hot key
    would go to the task that owns its state. This map-side combine reduces that skew.
    """
    columns = stream_df.columns

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            counts = (
                pa.Table.from_batches(chunk)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*columns, "count_all"]).rename_columns(
                [*columns, "copies"]
            ).to_batches()

    return stream_df.mapInArrow(
        count_duplicates,
        StructType([*stream_df.schema.fields, StructField("copies", LongType())]),
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream by `key`, regardless of how late duplicates arrive."""
    return pre_aggregate_duplicates(stream_df).drop("copies").dropDuplicates([key])
