"""Compute a sequence packing plan from a length histogram.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Running time and plan size
depend on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many bins, which caps the number of candidate patterns at roughly 20,000.
_LENGTH_CLASSES = 512
_STEPS_PER_CLASS = 20


class PackingPattern(NamedTuple):
    """A sequence layout, given as `runs` of (length, piece count), and the number of `sequences` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that exactly cover `histogram`, a mapping from length to piece count."""
    remaining = Counter(histogram)
    return _pack_residuals(fit_patterns(remaining, capacity), remaining, capacity)


def fit_patterns(remaining: Counter[int], capacity: int) -> list[PackingPattern]:
    """Fit and round the repeat count of each full pattern, subtracting the packed pieces from `remaining` in place."""
    bin_width = math.ceil(capacity / _LENGTH_CLASSES)
    num_bins = capacity // bin_width
    bins = [
        range(0),
        *(
            range(i * bin_width, (i - 1) * bin_width, -1)
            for i in range(1, num_bins + 1)
        ),
    ]
    bin_counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in bins], float
    )
    candidates = _enumerate_full_patterns(bin_counts)
    selected, repeats = non_negative_least_squares(candidates, bin_counts)

    patterns = []
    for index in np.argsort(-repeats, kind="stable"):
        pending_repeats = round(repeats[index])
        pattern_bins = [bins[i] for i in candidates[selected[index]] if i]
        while pending_repeats:
            required: Counter[int] = Counter()
            for bin_lengths in pattern_bins:
                required[
                    max(
                        bin_lengths,
                        key=lambda length: remaining[length] // (required[length] + 1),
                    )
                ] += 1
            num_sequences = min(
                pending_repeats,
                *(remaining[length] // count for length, count in required.items()),
            )
            if not num_sequences:
                break
            remaining.subtract(
                {length: count * num_sequences for length, count in required.items()}
            )
            patterns.append(PackingPattern(tuple(required.items()), num_sequences))
            pending_repeats -= num_sequences
    return patterns


def _enumerate_full_patterns(bin_counts: np.ndarray) -> np.ndarray:
    """Enumerate all ways to fill a sequence with up to three pieces from non-empty bins. Bin 0 means no piece."""
    num_bins = len(bin_counts) - 1
    shortest, middle = np.triu_indices(num_bins + 1)
    patterns = np.column_stack([num_bins - middle - shortest, middle, shortest])
    patterns = patterns[patterns[:, 0] >= middle]
    return patterns[((bin_counts[patterns] > 0) | (patterns == 0)).all(axis=1)]


def non_negative_least_squares(
    patterns: np.ndarray, bin_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern indices and positive repeat counts that best approximate `bin_counts`, ignoring bin 0.

    The Lawson-Hanson active-set method selects at most one pattern per bin, which keeps the rounding error small. The
    inverse Gram matrix of the selected patterns is updated incrementally as patterns are added and removed.
    """

    def compute_bin_usage(indices: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        used = np.bincount(
            patterns[indices].ravel(),
            np.repeat(repeats, patterns.shape[1]),
            len(bin_counts),
        )
        return used * (np.arange(len(bin_counts)) > 0)

    selected, repeats, gram_inv = np.zeros(0, int), np.zeros(0), np.zeros((0, 0))
    if not len(patterns):
        return selected, repeats
    columns = np.ascontiguousarray(patterns.T)
    rhs = bin_counts[columns].sum(axis=0)
    for _ in range(_STEPS_PER_CLASS * len(bin_counts)):
        neg_gradient = (bin_counts - compute_bin_usage(selected, repeats))[columns].sum(
            axis=0
        )
        entering = neg_gradient.argmax(keepdims=True)
        column = compute_bin_usage(entering, np.ones(1))
        gram_column = column[patterns[selected]].sum(axis=1)
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ direction[:-1]
        if neg_gradient.max() <= 1e-9 * bin_counts.max() or schur_complement <= 1e-9:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        selected, repeats = np.append(selected, entering), np.append(repeats, 0)
        while ((solution := gram_inv @ rhs[selected]) < 0).any():
            step_sizes = np.divide(
                repeats,
                repeats - solution,
                out=np.full(len(solution), np.inf),
                where=solution < 0,
            )
            leaving = step_sizes.argmin()
            repeats = np.delete(
                repeats + step_sizes[leaving] * (solution - repeats), leaving
            )
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            selected = np.delete(selected, leaving)
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
        repeats = solution
    return selected, repeats


def _pack_residuals(
    patterns: list[PackingPattern], remaining: Counter[int], capacity: int
) -> list[PackingPattern]:
    """Pack the remaining pieces using best-fit decreasing, filling sequences with the same layout in one batch."""
    by_space = sorted(
        (capacity - sum(length * run_size for length, run_size in p.runs), p)
        for p in patterns
    )
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect_left(by_space, length, key=itemgetter(0))
            space, pattern = (
                by_space.pop(index)
                if index < len(by_space)
                else (capacity, PackingPattern((), count))
            )
            run_size = min(space // length, count)
            filled = min(pattern.sequences, count // run_size)
            insort(
                by_space,
                (
                    space - run_size * length,
                    PackingPattern((*pattern.runs, (length, run_size)), filled),
                ),
            )
            if pattern.runs and filled < pattern.sequences:
                insort(
                    by_space,
                    (space, PackingPattern(pattern.runs, pattern.sequences - filled)),
                )
            count -= filled * run_size
    return [pattern for _, pattern in by_space]
