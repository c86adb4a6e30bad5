"""Skew-tolerant window functions over ordered groups of any size.

Oversized groups are split into slices that are sorted in parallel. Each slice receives only the state it needs from
the preceding slices: their aggregates, or their last few rows. If no group is oversized, the plan is a
plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.operators.slices import (
    GROUP,
    LAST_SLICE,
    SLICE,
    SliceBoundaries,
    SizeEstimates,
    repartition_by_row_count,
)

_WHOLE, _ONE = "_whole", "_one"

# Null-safe SQL templates for merging two partial results of each aggregate.
_MERGE_EXPRESSIONS = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
}


class TrailingAggregate(NamedTuple):
    """An aggregate over the `length` rows immediately preceding the current row."""

    aggregate: Column
    length: int


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, sorted ascending within each group. The methods add columns, and `rows` returns the result.

    Chained methods share a single shuffle. `trailing` must be called first.
    """

    _rows: DataFrame
    _source: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _cuts: SliceBoundaries | None
    _row_count: float

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group by the `keys` columns, or treat all rows as one group if `keys` is empty.

        `order_by` lists SQL expressions that form a unique sort key within a group; nulls sort first. `df` is
        scanned more than once, so it should be materialized or cheap to recompute.
        """
        if not keys:
            # Always 0. Spark would constant-fold a literal, removing the key used to join to the slice boundaries.
            df = df.withColumn(_WHOLE, F.expr(f"hash({order_by[-1]}) & 0"))
            keys = [_WHOLE]
        sizes = SizeEstimates.of(df, keys, order_by)
        return cls.along(
            df,
            keys,
            order_by,
            SliceBoundaries.find(df, keys, order_by, sizes),
            df,
            sizes.total,
        )

    @classmethod
    def along(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        boundaries: SliceBoundaries | None,
        state_source: DataFrame,
        row_count: float = 0,
    ) -> OrderedGroups:
        """Like `of`, but with precomputed slice boundaries.

        Cross-slice state is read from `state_source` to avoid a scan of `df`. It must contain at least the groups
        that are split and the columns that are aggregated. `row_count` estimates how many rows will be sorted; if
        omitted, the session determines the number of tasks.
        """
        df, state_source = (
            frame.withColumn(_ONE, F.lit(1)) for frame in (df, state_source)
        )
        if boundaries:
            df, state_source = boundaries.assign(df), boundaries.assign(state_source)
        return cls(df, state_source, keys, order_by, boundaries, row_count)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(GROUP, SLICE, LAST_SLICE, _WHOLE, _ONE)

    @property
    def row_count(self) -> float:
        """The estimated row count, for sizing downstream stages."""
        return self._row_count

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns, whose names must not already exist."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def joined(self, groups: DataFrame) -> OrderedGroups:
        """Left join a table with one row per group. After a window, only that table is shuffled."""
        per_slice = self._cuts.spread(groups) if self._cuts else groups
        return replace(
            self,
            _rows=self._rows.join(per_slice.hint("merge"), self._partition(), "left"),
        )

    def from_halves(
        self, paired_rows: DataFrame, is_primary: str, **secondary_columns: str
    ) -> OrderedGroups:
        """Replace the rows with `paired_rows`, merging each pair in the shuffle that the windows already require.

        Both rows of a pair share the same group and sort keys, and the one matching `is_primary` has all the original
        columns. That row is kept, and `secondary_columns` (alias to source column) are copied from the other.
        """
        paired_rows = paired_rows.withColumn(_ONE, F.lit(1))
        paired_rows = self._cuts.assign(paired_rows) if self._cuts else paired_rows
        pair_window = Window.partitionBy(*self._partition()).orderBy(
            *map(F.expr, [*self._order, is_primary])
        )
        lag_columns = {
            name: F.lag(column).over(pair_window)
            for name, column in secondary_columns.items()
        }
        return replace(
            self,
            _rows=self._shuffled(paired_rows)
            .withColumns(lag_columns)
            .filter(is_primary),
        )

    def numbered(self, name: str) -> OrderedGroups:
        """Add a 1-based `bigint` row number within each group."""
        numbered = self.accumulate(_ONE)._rows.withColumn(
            name, F.expr(f"earlier_{_ONE} + 1")
        )
        return replace(self, _rows=numbered.drop(f"earlier_{_ONE}"))

    def accumulate(self, *columns: str, by: str = "sum") -> OrderedGroups:
        """Add `earlier_<column>`, the running "sum" (default 0) or "max" (default null) of all preceding rows."""

        def build_running_aggregates(
            window: WindowSpec, prefix: str
        ) -> dict[str, Column]:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                f"{prefix}{column}": F.expr(f"{by}({column})").over(preceding_window)
                for column in columns
            }

        df = self._shuffled(self._rows).withColumns(
            build_running_aggregates(self._window(), "earlier_")
        )
        carryover = dict.fromkeys(columns, "NULL")
        if self._cuts:
            carryover = {column: f"_carried_{column}" for column in columns}
            source = (
                self._source
                if set(columns) <= set(self._source.columns)
                else self._rows
            )
            slices = source.filter(f"{LAST_SLICE} > 0").groupBy(GROUP, SLICE)
            slices = slices.agg(
                *(F.expr(f"{by}({column}) AS {column}") for column in columns)
            )
            slices = slices.withColumns(
                build_running_aggregates(
                    Window.partitionBy(GROUP).orderBy(SLICE), "_carried_"
                )
            )
            # Reuse the boundaries' join strategy: with one row per slice, this table is small exactly when they are.
            df = replace(self._cuts.points, table=slices.drop(*columns)).attach(
                df, [GROUP, SLICE], "left"
            )
        merged = {
            f"earlier_{c}": F.expr(
                _MERGE_EXPRESSIONS[by].format(f"earlier_{c}", carryover[c])
            )
            for c in columns
        }
        return replace(
            self, _rows=df.withColumns(merged).select(*self._rows.columns, *merged)
        )

    def trailing(
        self, columns: Mapping[str, TrailingAggregate], among: str | None = None
    ) -> OrderedGroups:
        """Add rolling aggregates over the immediately preceding rows. They are null on a group's first row.

        If the SQL predicate `among` is given, only matching rows count towards a window frame.
        """
        df = self._rows.withColumn("_lent", F.lit(False))
        if self._cuts:
            lookback = max(length for _, length in columns.values())
            lookback_rows = self._lead_ins(lookback, among or "true").withColumn(
                "_lent", F.lit(True)
            )
            df = df.unionByName(lookback_rows, allowMissingColumns=True)
        df = self._shuffled(df)

        if among is None:
            window = self._window()
            df = df.withColumns(
                {
                    name: agg.over(window.rowsBetween(-length, -1))
                    for name, (agg, length) in columns.items()
                }
            )
        else:
            window = self._window(among)
            inclusive_aggs = [
                agg.over(window.rowsBetween(1 - length, 0)).alias(name)
                for name, (agg, length) in columns.items()
            ]
            preceding_window = self._window().rowsBetween(Window.unboundedPreceding, -1)
            df = df.withColumn(
                "_state", F.when(F.expr(among), F.struct(*inclusive_aggs))
            )
            df = df.withColumn(
                "_state", F.last("_state", ignorenulls=True).over(preceding_window)
            )
            df = df.select("*", "_state.*").drop("_state")
        return replace(self, _rows=df.filter("NOT _lent").drop("_lent"))

    def _lead_ins(self, lookback: int, among: str) -> DataFrame:
        """Return copies of the `lookback` rows preceding each slice, even if they span several earlier slices."""
        order_by = [F.expr(expr) for expr in self._order]
        reverse_row_number = F.row_number().over(
            Window.partitionBy(*self._partition()).orderBy(*map(F.desc, order_by))
        )
        tail_rows = self._source.filter(
            f"{LAST_SLICE} > 0 AND {SLICE} < {LAST_SLICE} AND ({among})"
        )
        tail_rows = (
            tail_rows.withColumn("_from_end", reverse_row_number)
            .filter(f"_from_end <= {lookback}")
            .drop("_from_end")
        )
        last_target_slice = F.lead(SLICE, lookback).over(
            Window.partitionBy(*self._keys).orderBy(*order_by)
        )
        tail_rows = tail_rows.withColumn(
            "_reach", F.coalesce(last_target_slice, F.col(LAST_SLICE))
        )
        return tail_rows.withColumn(
            SLICE, F.expr(f"explode(sequence({SLICE} + 1, _reach))")
        ).drop("_reach")

    def _partition(self) -> list[str]:
        # LAST_SLICE does not split partitions further, but lets filters on it be pushed down below the windows.
        return [*self._keys, SLICE, LAST_SLICE] if self._cuts else list(self._keys)

    def _shuffled(self, df: DataFrame) -> DataFrame:
        """Repartition explicitly, as a window would otherwise reuse a coarser upstream partitioning and its skew."""
        return repartition_by_row_count(df, self._partition(), self._row_count)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self._partition(), *map(F.expr, extra_keys)).orderBy(
            *map(F.expr, self._order)
        )
