"""A sparse bag-of-subwords matrix that stores each word's subwords once across all texts."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from touchline.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class SubwordBags:
    """A sparse matrix of relative subword frequencies, with one row per text and `width` columns (slots).

    `text_offsets` delimits each text's distinct `words` and their `shares`, the weight a word gives each of its
    subwords. `word_offsets` delimits each word's subword `slots`. Every word has at least one subword.
    """

    text_offsets: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    word_offsets: np.ndarray
    slots: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.text_offsets) - 1

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        return np.array(
            [np.bincount(*self.row(row), self.width) for row in range(len(self))], dtype
        )

    def __matmul__(self, vectors: np.ndarray) -> np.ndarray:
        rows = np.repeat(np.arange(len(self)), np.diff(self.text_offsets))
        word_sums = (
            np.add.reduceat(column[self.slots], self.word_offsets[:-1])
            for column in vectors.T
        )
        return np.column_stack(
            [
                np.bincount(rows, column[self.words] * self.shares, len(self))
                for column in word_sums
            ]
        )

    def spread(
        self, updates: np.ndarray, vectors: np.ndarray, rates: np.ndarray
    ) -> None:
        """Add `rates[:, None] * (bags.T @ updates)` to `vectors` in place, updating only the slots these texts use."""
        text_sizes = np.diff(self.text_offsets)
        word_sizes = np.diff(self.word_offsets)
        rates = rates[self.slots]
        for column, update in zip(vectors.T, updates.T):
            word_updates = np.bincount(
                self.words, np.repeat(update, text_sizes) * self.shares, len(word_sizes)
            )
            np.add.at(
                column,
                self.slots,
                np.repeat(word_updates.astype(column.dtype), word_sizes) * rates,
            )

    def row(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and weights of one text. Slots may repeat, in which case their weights are additive."""
        start, end = self.text_offsets[row : row + 2]
        indices, sizes = _gather_segments(self.word_offsets, self.words[start:end])
        return self.slots[indices].astype(np.intp), np.repeat(
            self.shares[start:end], sizes
        )

    def take(self, rows: np.ndarray) -> SubwordBags:
        """Select the given rows. The result shares its word-to-subword mapping with this matrix."""
        indices, sizes = _gather_segments(self.text_offsets, rows)
        return replace(
            self,
            text_offsets=lengths_to_offsets(sizes),
            words=self.words[indices],
            shares=self.shares[indices],
        )

    def compact(self) -> SubwordBags:
        """Return an equivalent matrix without unused words, so that they add no cost to matrix multiplication."""
        used_words, words = np.unique(self.words, return_inverse=True)
        indices, sizes = _gather_segments(self.word_offsets, used_words)
        return replace(
            self,
            words=words,
            word_offsets=lengths_to_offsets(sizes),
            slots=self.slots[indices].astype(np.intp),
        )

    def norms(self, scale: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each row after multiplying its weights by the per-slot `scale`."""
        squared_norms = np.zeros(len(self))
        slot_totals = np.zeros(self.width, scale.dtype)
        for row in range(len(self)):
            slots, weights = self.row(row)
            scaled_weights = weights * scale[slots]
            np.add.at(slot_totals, slots, scaled_weights)
            squared_norms[row] = (slot_totals[slots] * scaled_weights).sum()
            slot_totals[slots] = 0
        return np.sqrt(squared_norms)


def _gather_segments(
    offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated element indices and the lengths of the selected segments."""
    sizes = offsets[segment_ids + 1] - offsets[segment_ids]
    return concat_ranges(offsets[segment_ids], sizes), sizes
