"""Lookup joins that choose between a broadcast and a shuffle based on table size."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.scratch import materialize, materialize_with_metrics
from touchline.settings import BROADCAST_BYTES

_HASH_ENTRY_BYTES = 32
_MAX_IN_LIST_IDS = 1000


@dataclass(frozen=True)
class LookupTable:
    """A materialized table that is broadcast if its measured size allows, and otherwise shuffled with skew handling."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        # JSON length is a conservative size estimate that accounts for variable-length strings and arrays.
        size_bytes = F.expr(
            f"coalesce(sum({_HASH_ENTRY_BYTES} + octet_length(to_json(struct(*)))), 0)"
        )
        materialized, metrics = materialize_with_metrics(df, size=size_bytes)
        return cls(materialized, metrics["size"] <= BROADCAST_BYTES.of(df.sparkSession))

    def renamed(self, column_mapping: Mapping[str, str]) -> LookupTable:
        return replace(self, table=self.table.withColumnsRenamed(dict(column_mapping)))

    def narrowing(self, key: str, *columns: str) -> str:
        """Build a SQL prefilter that keeps every row where any of `columns` matches an id in this table's `key` column.

        A small set of ids becomes an IN list, so a Parquet scan can skip data that the join would discard anyway.
        With too many ids, the predicate is just `true`.
        """
        ids = [
            f"{value}L"
            for (value,) in self.table.select(key).dropna().head(_MAX_IN_LIST_IDS + 1)
        ]
        if len(ids) > _MAX_IN_LIST_IDS:
            return "true"
        return " OR ".join(
            f"{column} IN ({', '.join(ids) or 'NULL'})" for column in columns
        )

    def attach(
        self, df: DataFrame, on: str | list[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df` (left side) to this table (right side)."""
        if self.is_small:
            return df.join(F.broadcast(self.table), on, how)
        return adaptive_skew_join(df, self.table.hint("merge"), on, how)

    def rereadable(self, joined: DataFrame) -> DataFrame:
        """Materialize a join to this table for reuse, unless it is a broadcast join, which is cheaper to recompute."""
        return joined if self.is_small else materialize(joined)


def adaptive_skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key in `df` across many tasks.

    AQE skips skew join optimization when the operator before or after the join shares its partitioning, such as an
    aggregation on the same key. Adding a redundant join key gives the join its own partitioning.
    """
    join_keys = [on] if isinstance(on, str) else on
    left, right = (
        side.withColumn("_join_hash", F.hash(*join_keys)) for side in (df, lookup_df)
    )
    return left.join(right, [*join_keys, "_join_hash"], how).drop("_join_hash")
