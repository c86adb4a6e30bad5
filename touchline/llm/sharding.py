"""Balanced sharding, solved as a minimax linear partition of ordered groups.

Groups are sorted by hash, which also shuffles the corpus. A binary search finds the minimum capacity at which greedy
packing fits into the requested number of shards, and the sorted groups are then split within that capacity.

The search only needs the group boundaries near its cut points. It starts from a coarse set of boundaries and assumes
that a range with unfetched boundaries can be split anywhere, which can only underestimate the capacity. Whenever a cut
falls in such a range, the nearby boundaries are fetched and the search is repeated, so the final result is exact.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm.frames import row_struct
from touchline.llm.numbering import with_group_row_number
from touchline.operators.bins import with_bin_index
from touchline.scratch import materialize
from touchline.settings import IntSetting, get_shuffle_partitions
from touchline.sources.tables import create_small_dataframe

# Approximate number of boundaries fetched per iteration, with a minimum of a few per shard. Does not affect results.
MAX_FETCHED_BOUNDARIES = IntSetting("spark.touchline.llm.fetchedBorders", 16_384)


class GroupBoundary(NamedTuple):
    """The start of a group: the cumulative size, group count and row count for all hashes below `least_hash`."""

    position: int
    groups: int
    rows: int
    least_hash: int | None


def assign_shards(
    df: DataFrame, shards: int, size: Column, group_key: Column, row_key: Column
) -> DataFrame:
    """Add a zero-based `shard` to each row, and a consecutive zero-based `slot` within that shard.

    Rows with the same `group_key`, including null, go to the same shard. The cuts between the ordered groups minimize
    the size of the largest shard, with ties broken to keep the remaining shards as balanced as possible. Slots are
    shuffled by a hash of `row_key`, which should be unique per row; it also spreads a skewed group across tasks.

    Every row is assigned, including duplicates and ties. A null or non-positive `size` counts as 1. If there are fewer
    groups than shards, the trailing shards are empty. Existing `shard` and `slot` columns are overwritten. Empty input
    produces empty output.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keyed_df = df.select(
        row_struct(df, "shard", "slot"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.xxhash64(group_key).alias("group"),
        F.xxhash64(row_key, F.lit("slot")).alias("draw"),
    )
    groups_df, coarse_boundaries = _compute_group_boundaries(keyed_df)
    cuts = [
        *_find_shard_boundaries(groups_df, coarse_boundaries, shards),
        coarse_boundaries[-1],
    ]
    start_hashes = F.from_json(
        F.lit(json.dumps([cut.least_hash for cut in cuts])), "array<long>"
    )
    binned_df = with_bin_index(
        keyed_df.withColumn("starts", start_hashes),
        "starts",
        F.col("group"),
        "begun",
        shards,
    )
    row_counts = {
        shard: end.rows - start.rows
        for shard, (start, end) in enumerate(pairwise(cuts))
    }
    numbered_df = with_group_row_number(
        binned_df.selectExpr("row", "draw", "begun - 1L AS shard"), "shard", row_counts
    )
    return numbered_df.selectExpr("row.*", "int(shard) AS shard", "number AS slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new `path`. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _compute_group_boundaries(
    keyed_df: DataFrame,
) -> tuple[DataFrame, list[GroupBoundary]]:
    """Return each group's `size` and boundary, plus the coarse boundaries of the hash ranges.

    Running totals are computed within each hash range, then shifted by that range's global offset.
    """
    spark = keyed_df.sparkSession
    shift = (
        64
        - min(
            16 * get_shuffle_partitions(spark), MAX_FETCHED_BOUNDARIES.of(spark)
        ).bit_length()
    )
    range_window = Window.partitionBy("range").orderBy("group")
    increments = {"position": F.col("size"), "groups": F.lit(1), "rows": F.col("count")}
    local_totals_df = materialize(
        keyed_df.groupBy("group")
        .agg(F.sum("size").alias("size"), F.count("*").alias("count"))
        .withColumn("range", F.shiftright("group", shift))
        .withColumns(
            {
                name: F.sum(increment).over(range_window) - increment
                for name, increment in increments.items()
            }
        )
    )
    range_offsets, totals = {}, [0] * len(increments)
    for range_id, *range_totals in sorted(
        local_totals_df.groupBy("range").agg(*map(F.sum, increments.values())).collect()
    ):
        range_offsets[range_id], totals = totals, [
            total + delta for total, delta in zip(totals, range_totals)
        ]
    coarse_boundaries = [
        *(
            GroupBoundary(*start, range_id << shift)
            for range_id, start in range_offsets.items()
        ),
        GroupBoundary(*totals, None),
    ]
    offsets_df = create_small_dataframe(
        spark,
        range_offsets.items(),
        StructType.fromDDL("range long, before array<long>"),
    )
    global_totals = {
        name: F.col(name) + F.col("before")[i] for i, name in enumerate(increments)
    }
    return (
        local_totals_df.join(F.broadcast(offsets_df), "range").withColumns(
            global_totals | {"least_hash": F.col("group")}
        ),
        coarse_boundaries,
    )


def _find_shard_boundaries(
    groups_df: DataFrame, coarse_boundaries: Sequence[GroupBoundary], shards: int
) -> list[GroupBoundary]:
    """Return the starting boundary of each shard."""
    spark = groups_df.sparkSession
    largest_groups = (
        groups_df.orderBy(F.desc("size"), "position")
        .limit(shards)
        .select("position", "size")
        .collect()
    )
    index = _BoundaryIndex(coarse_boundaries)
    fetch_radius = max(4, MAX_FETCHED_BOUNDARIES.of(spark) // (6 * shards))
    while True:
        capacity = _find_min_capacity(
            index, shards, max((size for _, size in largest_groups), default=0)
        )
        index.guesses.clear()
        cuts = _choose_balanced_cuts(index, shards, capacity, largest_groups)
        if not index.guesses:
            return [index.borders[position] for position in cuts]
        to_fetch_df = create_small_dataframe(
            spark,
            zip(index.groups_near_guesses(fetch_radius)),
            StructType.fromDDL("groups long"),
        )
        index.add(
            groups_df.join(F.broadcast(to_fetch_df), "groups")
            .select(*GroupBoundary._fields)
            .collect()
        )


class _BoundaryIndex:
    """A sorted index of the boundaries fetched so far.

    A position in an interval with unfetched boundaries is treated as a boundary and recorded in `guesses`.
    """

    def __init__(self, coarse_boundaries: Sequence[GroupBoundary]) -> None:
        self.borders: dict[int, GroupBoundary] = {}
        self.guesses: set[int] = set()
        self.end = coarse_boundaries[-1].position
        self.add(coarse_boundaries)

    def add(self, boundaries: Iterable[Sequence[int]]) -> None:
        self.borders.update(
            (boundary[0], GroupBoundary(*boundary)) for boundary in boundaries
        )
        self._positions = sorted(self.borders)

    def around(self, position: int) -> tuple[int, int]:
        """Return the nearest boundary at or before `position` and the nearest at or after it."""
        lower, upper = self._stretch(position)
        if upper.groups - lower.groups <= 1:
            return lower.position, upper.position
        self.guesses.add(position)
        return position, position

    def groups_near_guesses(self, radius: int) -> set[int]:
        """Return `2 * radius` evenly spaced group indices per guess, covering its interval and extending either side."""
        group_indices: set[int] = set()
        for lower, upper in map(self._stretch, self.guesses):
            middle = (lower.groups + upper.groups) // 2
            step = math.ceil((upper.groups - lower.groups) / radius)
            group_indices.update(
                range(middle - radius * step, middle + radius * step, step)
            )
        return group_indices

    def _stretch(self, position: int) -> tuple[GroupBoundary, GroupBoundary]:
        position = min(max(position, 0), self.end)
        indices = bisect_right(self._positions, position) - 1, bisect_left(
            self._positions, position
        )
        return (
            self.borders[self._positions[indices[0]]],
            self.borders[self._positions[indices[1]]],
        )


def _find_min_capacity(index: _BoundaryIndex, shards: int, max_group_size: int) -> int:
    def is_feasible(capacity: int) -> bool:
        position = 0
        for _ in range(shards):
            position = index.around(position + capacity)[0]
        return position == index.end

    return bisect_left(range(index.end + 1), True, lo=max_group_size, key=is_feasible)


def _choose_balanced_cuts(
    index: _BoundaryIndex,
    shards: int,
    capacity: int,
    largest_groups: Sequence[tuple[int, int]],
) -> list[int]:
    """Choose the cuts closest to an even split that keep the current and all remaining shards within `capacity`."""
    earliest_cuts = [index.end]
    for _ in range(shards - 1):
        earliest_cuts.append(index.around(earliest_cuts[-1] - capacity)[1])
    cuts = [0]
    for remaining_shards in range(shards - 1, 0, -1):
        start = cuts[-1]
        remaining_sizes = (
            size for position, size in largest_groups if position >= start
        )
        target = start + _target_shard_size(
            index.end - start, remaining_shards + 1, remaining_sizes
        )
        lower, upper = index.around(target)
        nearest = lower if start < lower and target - lower <= upper - target else upper
        cuts.append(
            min(
                max(nearest, earliest_cuts[remaining_shards]),
                index.around(start + capacity)[0],
            )
        )
    return cuts


def _target_shard_size(total: int, shards: int, sizes_descending: Iterable[int]) -> int:
    """Return the average shard size after giving each group that exceeds it a dedicated shard."""
    for size in sizes_descending:
        if shards == 1 or size * shards <= total:
            break
        total, shards = total - size, shards - 1
    return max(1, total // shards)
