"""Shingle sets, compressed to the content that documents share.

A shingle that occurs in only one document contributes only to that document's set size. Shingles that occur in exactly
the same documents are always counted together, so they are merged into one *passage*, weighted by its shingle count.
The intersection size of two sets is then the total weight of their shared passages, so a pair of long near-duplicates
takes only a few numbers to represent. Shingles and passages are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    binary_slices,
    get_bytes_and_offsets,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    iter_text_chunks,
    window_hashes,
)
from touchline.llm.frames import configure_arrow_batch_size
from touchline.llm.words import tokenize_whitespace
from touchline.settings import IntSetting, get_shuffle_partitions

# Bytes of input text per shingle-sorting task. Like the library's other limits, it does not affect results.
BUCKET_BYTES = IntSetting("spark.touchline.llm.shingleBucketBytes", 12 * 2**20)

# Sorting takes several times the memory of the shingles themselves, so each bucket is sorted in multiple passes.
_SORTS_PER_BUCKET = 4
_BYTES_PER_SHINGLE = 6
_HOT_SHINGLE_SAMPLES = 32


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles.

    A text with at least one word but fewer than `length` produces a single shingle.
    """
    words = tokenize_whitespace(texts)
    word_counts = np.bincount(words.rows, minlength=len(texts))
    padded = np.zeros(len(words.rows) + length * len(texts), np.int64)
    padded[np.arange(len(words.rows)) + length * words.rows] = words.hashes()
    window_counts = np.maximum(word_counts - length + 1, word_counts > 0)
    hashes = window_hashes(padded, range(length), len(padded) - length)
    hashes = hashes[
        concat_ranges(lengths_to_offsets(word_counts + length)[:-1], window_counts)
    ]
    for start, end in pairwise(lengths_to_offsets(window_counts).tolist()):
        hashes[start:end].sort()
    rows = np.repeat(np.arange(len(texts)), window_counts)
    distinct_indices = run_starts(rows, hashes)
    return rows[distinct_indices], hashes[distinct_indices]


def find_shared_passages(
    texts_df: DataFrame, length: int, text_count: int, text_bytes: int
) -> DataFrame:
    """Return one row per text and `passage`, with the passage's `weight` and document frequency (`holders`).

    `id` must be unique. Each text also gets one row with a null passage, whose weight is the size of its shingle set.
    """
    spark = texts_df.sparkSession
    texts_df = configure_arrow_batch_size(texts_df)
    buckets = max(
        get_shuffle_partitions(spark), math.ceil(text_bytes / BUCKET_BYTES.of(spark))
    )
    hot_threshold = max(
        text_bytes // (4 * _BYTES_PER_SHINGLE * buckets), _HOT_SHINGLE_SAMPLES
    )
    hot_shingles = (
        _find_hot_shingles(texts_df, length, hot_threshold)
        if text_count > hot_threshold
        else np.zeros(0, np.int64)
    )
    return (
        texts_df.mapInArrow(
            partial(
                _bucket_shingles, length=length, buckets=buckets, crowded=hot_shingles
            ),
            "bucket int, is_sizes boolean, ids binary, values binary",
        )
        .repartitionById(buckets, "bucket")
        .mapInArrow(
            partial(
                _group_shingles_into_passages,
                crowded=hot_shingles,
                text_count=text_count,
            ),
            "id long, passage long, holders long, weight long",
        )
        .repartition("id")
        .groupBy("id", "passage", "holders")
        .agg(F.sum("weight").alias("weight"))
    )


def _find_hot_shingles(
    texts_df: DataFrame, length: int, hot_threshold: int
) -> np.ndarray:
    """Return the shingles whose document frequency, estimated from a sample, is at least `hot_threshold`.

    The threshold is a quarter of a bucket, so there are at most a few per bucket. Each hot shingle becomes its own
    passage, so its occurrences need not be colocated. Intersections are the same whichever shingles are selected.
    """

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch({"shingle": shingle_sets(chunk["text"], length)[1]})

    sample_df = texts_df.filter(
        F.pmod(F.xxhash64("id"), F.lit(hot_threshold // _HOT_SHINGLE_SAMPLES)) == 0
    )
    counts_df = (
        sample_df.mapInArrow(extract_shingles, "shingle long")
        .groupBy("shingle")
        .count()
    )
    return np.array(
        [
            row.shingle
            for row in counts_df.filter(f"count >= {_HOT_SHINGLE_SAMPLES}").collect()
        ],
        np.int64,
    )


def _bucket_shingles(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles into buckets, packing many per row. Set sizes share the shuffle to avoid a second scan."""

    def pack_by_bucket(
        partition_keys: np.ndarray, ids: np.ndarray, values: np.ndarray, is_sizes: bool
    ) -> pa.RecordBatch:
        bucket = ((partition_keys >> 16) % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        starts = run_starts(bucket[order])
        offsets = np.append(starts, len(order))
        return pa.record_batch(
            {
                "bucket": bucket[order[starts]].astype(np.int32),
                "is_sizes": np.full(len(starts), is_sizes),
                "ids": binary_slices(ids[order], offsets),
                "values": binary_slices(values[order], offsets),
            }
        )

    for chunk in iter_text_chunks(batches):
        ids = chunk["id"].to_numpy()
        rows, shingles = shingle_sets(chunk["text"], length)
        yield pack_by_bucket(
            splitmix64(ids), ids, np.bincount(rows, minlength=len(ids)), is_sizes=True
        )
        partition_keys = np.where(
            _is_in(shingles, crowded), splitmix64(ids)[rows], shingles
        )
        yield pack_by_bucket(partition_keys, ids[rows], shingles, is_sizes=False)


def _group_shingles_into_passages(
    batches: Iterable[pa.RecordBatch], crowded: np.ndarray, text_count: int
) -> Iterator[pa.RecordBatch]:
    """Group one bucket's shingles into passages, each keyed by a hash of the set of documents that contain it."""

    def unpack(packed_batch: pa.RecordBatch) -> np.ndarray:
        return np.stack(
            [
                get_bytes_and_offsets(packed_batch[name])[0].view(np.int64)
                for name in ("ids", "values")
            ]
        )

    postings = [np.zeros((2, 0), np.int64)]
    for batch in batches:
        is_sizes = batch["is_sizes"].to_numpy(zero_copy_only=False)
        postings.append(unpack(batch.filter(~is_sizes)))
        ids, sizes = unpack(batch.filter(is_sizes))
        nulls = pa.nulls(len(ids), pa.int64())
        yield pa.record_batch(
            {"id": ids, "passage": nulls, "holders": nulls, "weight": sizes}
        )

    for sort_pass in range(_SORTS_PER_BUCKET):
        ids, shingles = np.hstack(
            [block[:, block[1] % _SORTS_PER_BUCKET == sort_pass] for block in postings]
        )
        yield from _compute_passage_weights(
            ids, shingles, crowded, text_count
        ).to_batches()


def _compute_passage_weights(
    ids: np.ndarray, shingles: np.ndarray, crowded: np.ndarray, text_count: int
) -> pa.Table:
    order = np.argsort(shingles)
    starts = run_starts(shingles[order])
    doc_freqs = np.diff(starts, append=len(order))
    distinct_shingles = shingles[order[starts]]
    is_hot = _is_in(distinct_shingles, crowded)
    shared = np.flatnonzero(is_hot | (doc_freqs > 1))
    doc_freqs = doc_freqs[shared]
    distinct_shingles = distinct_shingles[shared]
    is_hot = is_hot[shared]
    ids = ids[order[concat_ranges(starts[shared], doc_freqs)]]
    passages = np.where(
        is_hot,
        distinct_shingles,
        np.add.reduceat(splitmix64(ids), lengths_to_offsets(doc_freqs)[:-1]),
    )
    postings = pa.table(
        {
            "id": ids,
            "passage": np.repeat(passages, doc_freqs),
            "holders": np.repeat(np.where(is_hot, text_count, doc_freqs), doc_freqs),
        }
    )
    passage_weights = postings.group_by(
        postings.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return passage_weights.rename_columns({"count_all": "weight"})


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
