"""NumPy and Arrow steps that the operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row counts for besides its text, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 64


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, by the SplitMix64 generator's output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def window_hashes(hashes: np.ndarray, offsets: Iterable[int], count: int) -> np.ndarray:
    """For each of the first `count` positions, one hash of the values at the given offsets from it."""
    combined = np.zeros(count, np.int64)
    for offset in offsets:
        combined += hashes[offset : offset + count] * (
            splitmix64(np.array([offset]))[0] | 1
        )
    return combined


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the equally long columns takes a new value, the first position included."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_new)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the consecutive runs of these lengths starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets. A null has no bytes."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    edges = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of `values` between consecutive offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 2 * 2**20
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about `chunk_bytes` in their column `text`, which bounds a task's working memory."""
    held, size = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                len(batch),
                np.searchsorted(offsets, offsets[start] + chunk_bytes - size),
            )
            held.append(batch.slice(start, end - start))
            size = size + offsets[end] - offsets[start]
            start = end
            if size >= chunk_bytes:
                chunk, held, size = pa.concat_batches(held), [], 0
                yield chunk
    if held:
        yield pa.concat_batches(held)
    # Workers outlive their tasks, and Arrow would keep their freed memory for them.
    pa.default_memory_pool().release_unused()
