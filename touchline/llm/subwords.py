"""Featurize texts as bags of hashed subwords: each word plus its character n-grams, including boundary markers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from touchline.llm.bags import SubwordBags
from touchline.llm.words import TokenizedTexts, tokenize_normalized, hash_words

BUCKET_BITS = 22

# Added to every bag's subword count to shrink the mean embedding of very short texts towards zero.
_PADDING_SUBWORDS = 64
_WORDS_PER_BATCH = 2**12


@dataclass(frozen=True)
class SubwordVocabulary:
    """The n-gram `lengths` and the hash `buckets` with embeddings. Out-of-vocabulary subwords map to the zero vector."""

    lengths: Sequence[int]
    buckets: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's subwords that hash to each bucket."""
        words = tokenize_normalized(texts)
        word_ids, slots, bag_sizes = self._known(words, len(texts))
        rows, slots = _expand_to_occurrences(
            words.rows, words.codes, word_ids, slots, len(words.vocabulary)
        )
        counts = np.bincount(
            rows * len(self.buckets) + slots, minlength=len(texts) * len(self.buckets)
        )
        return counts.reshape(len(texts), len(self.buckets)) / bag_sizes[:, None]

    def average(self, texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
        """Compute `shares(texts) @ embeddings`, summing each distinct word's embeddings only once."""
        words = tokenize_normalized(texts)
        word_ids, slots, bag_sizes = self._known(words, len(texts))
        word_sums = (
            np.bincount(word_ids, column[slots], len(words.vocabulary))
            for column in embeddings.T
        )
        text_sums = [
            np.bincount(words.rows, column[words.codes], len(texts))
            for column in word_sums
        ]
        return np.column_stack(text_sums) / bag_sizes[:, None]

    def _known(
        self, words: TokenizedTexts, text_count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word id and embedding slot of each in-vocabulary subword, and the size of each text's bag."""
        bucket_to_slot = np.zeros(2**BUCKET_BITS, np.min_scalar_type(len(self.buckets)))
        bucket_to_slot[self.buckets] = np.arange(1, len(self.buckets) + 1)
        matches = []
        subwords_per_word = np.zeros(len(words.vocabulary))
        for word_ids, buckets in _iter_ngram_buckets(words.vocabulary, self.lengths):
            subwords_per_word += np.bincount(word_ids, minlength=len(subwords_per_word))
            slots = bucket_to_slot[buckets]
            known_indices = np.flatnonzero(slots)
            matches.append(
                np.stack([word_ids[known_indices], slots[known_indices] - 1])
            )
        word_ids, slots = np.concatenate(matches, axis=1)
        return (
            word_ids,
            slots,
            np.bincount(words.rows, subwords_per_word[words.codes], text_count)
            + _PADDING_SUBWORDS,
        )


def present_buckets(
    texts: pa.Array, ngram_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, bucket) pairs for the subwords of each text."""
    words = tokenize_normalized(texts)
    word_ids, buckets = np.concatenate(
        [
            np.stack(ngrams)
            for ngrams in _iter_ngram_buckets(words.vocabulary, ngram_lengths)
        ],
        axis=1,
    )
    rows, codes = _distinct_pairs(words.rows, words.codes)
    return _distinct_pairs(
        *_expand_to_occurrences(rows, codes, word_ids, buckets, len(words.vocabulary))
    )


def word_counts(texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's sorted distinct words and their counts."""
    words = tokenize_normalized(texts)
    vocabulary = pc.unique(words.vocabulary).sort()
    codes = pc.index_in(words.vocabulary, vocabulary).to_numpy()[words.codes]
    pairs, counts = np.unique(words.rows << 32 | codes, return_counts=True)
    offsets = pa.array(
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts))), pa.int32()
    )
    distinct_words = vocabulary.take(pairs & 0xFFFFFFFF)
    return pa.ListArray.from_arrays(offsets, distinct_words), pa.ListArray.from_arrays(
        offsets, counts.astype(np.int32)
    )


def build_subword_bags(
    words: pa.ChunkedArray, counts: pa.ChunkedArray, ngram_lengths: Sequence[int]
) -> tuple[SubwordVocabulary, SubwordBags]:
    """Build a vocabulary of all observed buckets and a subword bag per text from the output of `word_counts`."""
    words_per_text = pc.list_value_length(words).to_numpy()
    flat_words = pc.list_flatten(words)
    vocabulary = pc.unique(flat_words).sort()
    codes = pc.index_in(flat_words, vocabulary).to_numpy()
    flat_counts = pc.list_flatten(counts).to_numpy()
    # Arrow would otherwise retain the memory from its hash tables, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    delimited_lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    subwords_per_word = 1 + sum(
        np.maximum(0, delimited_lengths - length + 1) for length in set(ngram_lengths)
    )
    text_offsets = lengths_to_offsets(words_per_text)
    word_offsets = lengths_to_offsets(subwords_per_word)
    weights = np.empty(len(codes), np.float32)
    for text_slice in map(slice, text_offsets, text_offsets[1:]):
        weights[text_slice] = flat_counts[text_slice] / (
            (subwords_per_word[codes[text_slice]] * flat_counts[text_slice]).sum()
            + _PADDING_SUBWORDS
        )
    slots = np.empty(word_offsets[-1], np.int32)
    is_observed = np.zeros(2**BUCKET_BITS, bool)
    slot_views = []
    for start in range(0, len(vocabulary), _WORDS_PER_BATCH):
        word_ids, buckets = map(
            np.concatenate,
            zip(
                *_iter_ngram_buckets(
                    vocabulary.slice(start, _WORDS_PER_BATCH), ngram_lengths
                )
            ),
        )
        slot_views.append(slots[word_offsets[start] :][: len(buckets)])
        slot_views[-1][:], is_observed[buckets] = (
            buckets[np.argsort(word_ids, kind="stable")],
            True,
        )
    bucket_to_slot = np.cumsum(is_observed, dtype=np.int32)
    for view in slot_views:
        view[:] = bucket_to_slot[view] - 1
    observed_buckets = np.flatnonzero(is_observed).astype(np.int32)
    return SubwordVocabulary(ngram_lengths, observed_buckets), SubwordBags(
        text_offsets, codes, weights, word_offsets, slots, len(observed_buckets)
    )


def _iter_ngram_buckets(
    vocabulary: pa.Array, ngram_lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and hash buckets, first for whole words and then for the n-grams of each length."""
    delimited_words = pc.binary_join_element_wise("<", vocabulary, ">", "")
    code_points = np.frombuffer(
        get_bytes_and_offsets(delimited_words)[0]
        .tobytes()
        .decode()
        .encode("utf-32-le"),
        np.uint32,
    )
    word_ids = np.arange(len(delimited_words), dtype=np.int32)
    word_lengths = pc.utf8_length(delimited_words).to_numpy()
    char_word_ids = np.repeat(word_ids, word_lengths)
    yield word_ids, (hash_words(vocabulary) & (2**BUCKET_BITS - 1)).astype(np.uint32)
    hashes = np.zeros(len(code_points), np.uint32)
    for length in range(1, max(ngram_lengths) + 1):
        last_chars = code_points[length - 1 :]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        if length in ngram_lengths:
            is_within_word = (
                char_word_ids[: len(last_chars)] == char_word_ids[length - 1 :]
            )
            yield char_word_ids[: len(last_chars)][is_within_word], hashes[
                is_within_word
            ] >> (32 - BUCKET_BITS)


def _expand_to_occurrences(
    rows: np.ndarray,
    codes: np.ndarray,
    word_ids: np.ndarray,
    values: np.ndarray,
    vocabulary_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Join word occurrences (`rows`, `codes`) to per-word `values` on word id, returning the matched rows and values."""
    counts = np.bincount(word_ids, minlength=vocabulary_size)
    values_by_word = values[np.argsort(word_ids, kind="stable")]
    return (
        np.repeat(rows, counts[codes]),
        values_by_word[concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])],
    )


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | values)
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
