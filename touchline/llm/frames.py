"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import run_starts, iter_text_chunks
from touchline.operators.lookup import LookupTable

TEXT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_OUTPUT_BYTES = 2**18
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session-wide Arrow batch limit to 2 MiB unless it is already configured, and return `df` unchanged.

    Both the JVM and the Python worker keep off-heap copies of a batch, and Spark's default only suits narrow rows.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` as a long and `text` as a string, to avoid name collisions with an operator's columns."""
    return documents.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def text_key() -> Column:
    """Build a join key named `key` that distinguishes different texts even when their ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def row_struct(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except `excluded_cols` into a `row` struct, so they cannot collide with an operator's own."""
    escaped_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_cols
    ]
    return F.struct(*(F.col(f"`{name}`") for name in escaped_cols)).alias("row")


def anti_join(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Left anti join `df` on all columns of `excluded_df`, avoiding a shuffle if the latter's measured size is small."""
    return (
        LookupTable.of(excluded_df)
        .attach(df, excluded_df.columns, "left_anti")
        .select(df["*"])
    )


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Keep one row per id, with the greatest `order_col` value. All rows with a null id are kept."""
    counts = df.groupBy(F.col(id_col).alias("id")).count()
    duplicate_ids = LookupTable.of(
        counts.filter("count > 1 AND id IS NOT NULL").select(F.col("id").alias(id_col))
    )
    if duplicate_ids.table.isEmpty():
        return df
    max_row = F.max_by(row_struct(df), F.struct(order_col)).alias("row")
    deduplicated_df = (
        duplicate_ids.attach(df, id_col, "left_semi")
        .groupBy(id_col)
        .agg(max_row)
        .select("row.*")
    )
    return deduplicated_df.unionByName(duplicate_ids.attach(df, id_col, "left_anti"))


def annotate_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], dict[str, Any]],
    schema: str,
    *excluded_cols: str,
) -> DataFrame:
    """Return each `row_struct` with the result of `func` on its text as a `found` struct. Only text is sent to Python."""

    @F.arrow_udf(schema)
    def annotate(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.concat_batches(
            [pa.record_batch(func(chunk["text"])) for chunk in chunks]
        ).to_struct_array()

    # Unless the UDF is nondeterministic, a filter on its result is pushed below the projection and evaluates it twice.
    annotations_col = annotate.asNondeterministic()(valid_utf8_text()).alias("found")
    return configure_arrow_batch_size(documents).select(
        row_struct(documents, *excluded_cols), annotations_col
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key` so that no group spans two batches."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = run_starts(rows[key].to_numpy())[-1]
        pending = rows.slice(last_group_start)
        if last_group_start:
            yield rows.slice(0, last_group_start)
    if pending is not None:
        yield pending


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Like `applyInArrow` for bounded-size groups with integer keys, but sends small groups to Python in one batch."""

    def iter_group_slices(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise([*run_starts(*key_arrays), len(batch)]):
                yield [key_array[start] for key_array in key_arrays], batch.slice(
                    start, end - start
                )

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for _, group in groupby(iter_group_slices(batches), itemgetter(0)):
            result = func(pa.concat_batches([group_slice for _, group_slice in group]))
            if result is not None:
                results.append(result)
                buffered_bytes += result.get_total_buffer_size()
            if buffered_bytes >= _OUTPUT_BYTES:
                yield pa.concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)
