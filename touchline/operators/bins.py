"""Assign values to bins using per-row boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_bin_index(
    df: DataFrame,
    boundaries: str,
    value: Column,
    output_column: str,
    max_boundaries: int,
) -> DataFrame:
    """Add `output_column`, the number of elements in the ascending array `boundaries` that are <= `value`.

    The array must have at most `max_boundaries` elements, and a null array is treated as empty. The binary search is
    unrolled into one projection per step so that it stays in generated code.
    """
    search_df = df.withColumns({"_sought": value, "_passed": F.lit(0)})
    for power in reversed(range(max_boundaries.bit_length())):
        should_advance = f"get({boundaries}, _passed + {2**power - 1}) <= _sought"
        search_df = search_df.withColumn(
            "_passed", F.expr(f"_passed + if({should_advance}, {2**power}, 0)")
        )
    # The generator blocks predicate pushdown. A filter on `output_column` would otherwise double in size at every step.
    return search_df.selectExpr(
        "* EXCEPT (_sought, _passed)", f"stack(1, _passed) AS {output_column}"
    )
