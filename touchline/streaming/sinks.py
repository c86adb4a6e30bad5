"""Exactly-once table sinks for stateful streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.versioned_table import VersionedTable


def commit_batch(table: VersionedTable, rows: DataFrame, number: int) -> None:
    """Commit `rows` for batch `number`, unless an interrupted run already committed it.

    Replayed batches are still evaluated through the noop sink, because stateful operators only commit their state
    when their output is consumed.
    """
    if table.is_committed(number):
        rows.write.format("noop").mode("overwrite").save()
    else:
        table.commit(rows, number)


def add_to_totals(table: VersionedTable, increments_df: DataFrame, number: int) -> None:
    """Add a batch's increments to the table's running totals, upserting only the affected keys."""
    key_columns = list(table.key)
    existing_df = table.read(before=number).withColumn("_touched", F.lit(False))
    sum_exprs = (
        F.sum(column).alias(column)
        for column in table.schema.names
        if column not in key_columns
    )
    grouped = (
        increments_df.withColumn("_touched", F.lit(True))
        .unionByName(existing_df)
        .groupBy(*key_columns)
    )
    commit_batch(
        table,
        grouped.agg(F.expr("bool_or(_touched) AS _touched"), *sum_exprs).filter(
            "_touched"
        ),
        number,
    )
