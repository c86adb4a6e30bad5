"""Consecutive row numbering within a small number of arbitrarily large groups."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.tables import create_small_dataframe


def with_group_row_number(
    df: DataFrame, key: str, row_counts: Mapping[int, int]
) -> DataFrame:
    """Add `number`, a zero-based row number per `key`, in a pseudorandom order determined by the hash column `draw`.

    `row_counts` maps each key to its row count, n. Each key is split into about sqrt(n) buckets, which are numbered
    separately and shifted by cumulative offsets, so no window partition holds much more than sqrt(n) rows.
    """
    bucket_counts = (
        (value, math.isqrt(count) + 1) for value, count in row_counts.items()
    )
    bucket_counts_df = F.broadcast(
        create_small_dataframe(
            df.sparkSession,
            bucket_counts,
            StructType.fromDDL(f"{key} long, parts long"),
        )
    )
    bucketed = df.join(bucket_counts_df, key).withColumn(
        "part", F.pmod("draw", "parts")
    )
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("part")) - F.col(
        "count"
    )
    bucket_offsets = (
        bucketed.groupBy(key, "part")
        .count()
        .select(key, "part", offset.alias("before"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(key, "part").orderBy("draw")) - 1
    )
    ranked = bucketed.withColumn("in_part", index_in_bucket).join(
        bucket_offsets, [key, "part"]
    )
    return ranked.select(*df.columns, F.expr("before + in_part AS number"))
