"""Split skewed, ordered groups into contiguous range slices.

A regular window sorts each group in a single task, which creates stragglers for a team that plays a third of all
matches, or a curve with one point per forecast. Sampling detects groups that fill half a shuffle partition and picks
their slice boundaries. Boundaries use the full sort key, so even a single high-volume day can be split. The sample
only affects load balancing: any boundaries produce the same exact result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.draws import SIZING, deterministic_uniform
from touchline.operators.bins import with_bin_index
from touchline.operators.lookup import LookupTable
from touchline.settings import SORTED_ROWS, MAX_UNSLICED_ROWS, get_shuffle_partitions

# Helper columns: the group key struct, the zero-based slice index, and the highest slice index in the group.
GROUP = "_group"
SLICE = "_slice"
LAST_SLICE = "_last_slice"

# Slices are much smaller than the largest unsliced group, so hash partitioning distributes them evenly.
_SLICES_PER_MAX_UNSLICED_GROUP = 16
# Caps the sample size, the number of boundaries and any per-slice state, regardless of data volume.
_MAX_SLICES = 100_000
_SAMPLES_PER_SLICE = 8
_SKEW_DETECTION_SAMPLES = 200


class SizeEstimates(NamedTuple):
    """Estimated row counts for the whole DataFrame and for its largest group."""

    total: float
    largest: float

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SizeEstimates:
        fraction = _skew_detection_rate(rows.sparkSession)
        group_counts = _hash_sample(rows, order, fraction).groupBy(*keys).count()
        return cls(
            *(
                (count or 0) / fraction
                for count in group_counts.selectExpr("sum(count)", "max(count)").first()
            )
        )


@dataclass(frozen=True)
class SliceBoundaries:
    """The ascending sort keys at which a new slice starts, for each skewed group."""

    keys: Sequence[str]
    order: Sequence[str]
    points: LookupTable
    most_per_group: int

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: SizeEstimates | None = None,
        packing_factor: int = 1,
    ) -> SliceBoundaries | None:
        """Compute slice boundaries, or return None if every group in `rows` fits in a single task.

        `order` lists SQL expressions to sort by, ascending. If rows are sorted in a packed format, `packing_factor`
        is the number of packed rows that take the space of one regular row.
        """
        spark = rows.sparkSession
        total_rows, largest_group_rows = sizes or SizeEstimates.of(rows, keys, order)
        rows_per_partition = min(
            total_rows / get_shuffle_partitions(spark),
            SORTED_ROWS.of(spark) * packing_factor,
        )
        skew_threshold = max(MAX_UNSLICED_ROWS.of(spark), rows_per_partition / 2)
        if largest_group_rows <= skew_threshold:
            return None

        rows_per_slice = max(
            skew_threshold / _SLICES_PER_MAX_UNSLICED_GROUP, total_rows / _MAX_SLICES, 1
        )
        samples_per_slice = min(_SAMPLES_PER_SLICE, math.ceil(rows_per_slice))
        boundaries = (
            _hash_sample(rows, order, samples_per_slice / rows_per_slice)
            .groupBy(F.struct(*keys).alias(GROUP))
            .agg(F.sort_array(F.collect_list(position(order))).alias("drawn"))
            .filter(f"size(drawn) > {samples_per_slice}")
            .selectExpr(
                GROUP,
                f"transform(sequence({samples_per_slice}, size(drawn) - 1, {samples_per_slice}), i -> drawn[i]) AS _cuts",
            )
        )
        return cls(
            keys,
            order,
            LookupTable.of(boundaries),
            math.ceil(2 * largest_group_rows / rows_per_slice),
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the columns `GROUP`, `SLICE` and `LAST_SLICE`."""
        with_boundaries = self.points.attach(
            rows.withColumn(GROUP, F.struct(*self.keys)), GROUP, "left"
        )
        sliced = with_bin_index(
            with_boundaries, "_cuts", position(self.order), SLICE, self.most_per_group
        )
        return sliced.withColumn(
            LAST_SLICE, F.expr("coalesce(array_size(_cuts), 0)")
        ).drop("_cuts")

    def spread(self, groups: DataFrame) -> DataFrame:
        """Explode each group's row into one row per slice, adding `SLICE` and `LAST_SLICE`."""
        with_boundaries = self.points.attach(
            groups.withColumn(GROUP, F.struct(*self.keys)), GROUP, "left"
        )
        with_last_slice = with_boundaries.selectExpr(
            *groups.columns, f"coalesce(array_size(_cuts), 0) AS {LAST_SLICE}"
        )
        return with_last_slice.withColumn(
            SLICE, F.expr(f"explode(sequence(0, {LAST_SLICE}))")
        )

    def mark(self, rows: DataFrame, flag_col: str, keys: Sequence[str]) -> DataFrame:
        """Add `flag_col`, which is true if the group identified by the `keys` columns is sliced, and null otherwise."""
        flags = replace(
            self.points,
            table=self.points.table.select(GROUP, F.lit(True).alias(flag_col)),
        )
        group_key = F.struct(
            *(
                F.col(column).alias(key)
                for column, key in zip(keys, self.keys, strict=True)
            )
        )
        return flags.attach(rows.withColumn(GROUP, group_key), GROUP, "left").drop(
            GROUP
        )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count` to bound per-task memory.

    Adaptive query execution sizes tasks by compressed bytes, which greatly underestimates the memory needed to sort
    narrow rows, and it never creates more tasks than the session has shuffle partitions.
    """
    spark = rows.sparkSession
    tasks_per_wave = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_waves = math.ceil(row_count / SORTED_ROWS.of(spark) / tasks_per_wave)
    return (
        rows.repartition(num_waves * tasks_per_wave, *keys)
        if num_waves > 1
        else rows.repartition(*keys)
    )


def sample_for_boundaries(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the sample that `SliceBoundaries.find` reads for any keys. It yields the same boundaries as `rows`."""
    return _hash_sample(rows, order, _skew_detection_rate(rows.sparkSession))


def position(order: Sequence[str]) -> Column:
    """Combine the `order` expressions into a single struct sort key."""
    return F.expr(
        "struct({})".format(
            ", ".join(f"{sort_expr} AS part_{i}" for i, sort_expr in enumerate(order))
        )
    )


def _skew_detection_rate(spark: SparkSession) -> float:
    return min(1.0, _SKEW_DETECTION_SAMPLES / MAX_UNSLICED_ROWS.of(spark))


def _hash_sample(rows: DataFrame, order: Sequence[str], fraction: float) -> DataFrame:
    """Sample by hash. Unlike `DataFrame.sample`, this is deterministic and is pushed below joins and aggregates."""
    return rows.filter(deterministic_uniform(SIZING, *order) < fraction)
