"""Sequence packing: combine document pieces into fixed-capacity training sequences."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm.frames import row_struct
from touchline.llm.numbering import with_group_row_number
from touchline.llm.packing_plan import PackingPattern, plan_packing
from touchline.scratch import materialize
from touchline.sources.tables import create_small_dataframe

_SLOT_RANGE_SCHEMA = "length long, first long, beyond long, times long, first_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a zero-based, gapless `sequence_id` and `offset` to pieces with `doc_id`, `piece` and `length` columns.

    Only the length histogram (at most `capacity` rows) is collected to the driver, as input to `plan_packing`.
    Pieces of each length are numbered in a deterministic pseudorandom order and fill the plan's slots in that order.

    Every row gets its own slot, including duplicates and rows with a null id. Raises ValueError if a length is null or
    outside [1, `capacity`]. Existing output columns are overwritten. Empty input returns an empty DataFrame.
    """
    hashed_pieces = materialize(
        pieces.select(
            row_struct(pieces, "sequence_id", "offset"),
            F.when(
                F.col("length").between(1, capacity), F.col("length").cast("long")
            ).alias("length"),
            F.xxhash64("doc_id", "piece").alias("draw"),
        )
    )
    histogram = dict(hashed_pieces.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    slot_ranges = create_small_dataframe(
        pieces.sparkSession,
        _iter_slot_ranges(plan_packing(histogram, capacity)),
        StructType.fromDDL(_SLOT_RANGE_SCHEMA),
    )
    return (
        with_group_row_number(hashed_pieces, "length", histogram)
        .join(F.broadcast(slot_ranges), "length")
        .filter("first <= number AND number < beyond")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first) div times AS sequence_id",
            "first_offset + (number - first) % times * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token `ids` of packed pieces into one row per `sequence_id`, with `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concat_ids_sql = "aggregate(pieces.ids, binary(''), (so_far, more) -> concat(so_far, more)) AS ids"
    grouped = packed.groupBy("sequence_id").agg(pieces)
    return grouped.selectExpr(
        "sequence_id",
        concat_ids_sql,
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _iter_slot_ranges(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece numbers assigned to each run of each pattern, with its starting sequence and offset."""
    assigned: Counter[int] = Counter()
    sequence_id = 0
    for runs, num_sequences in patterns:
        offset = 0
        for length, count in runs:
            yield length, assigned[length], assigned[
                length
            ] + count * num_sequences, count, sequence_id, offset
            assigned[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
