"""Detect benchmark contamination in training documents using spaced seeds.

A seed is a hash of the words at a mask's 1s. The 0s are wildcards, so a passage with some words substituted still
shares seeds with its source. Documents and benchmark items are joined on their seeds, and the context around each hit
is compared word by word. A Bloom filter of the benchmark's seeds discards nearly all non-matching document seeds
before they are emitted as rows.

Benchmark items often share a template, which may also appear in a third of the documents. To limit the resulting join
skew, a seed shared by many items (a hot seed) has its join key extended with one context word, so that a hit joins
only the items it could overlap through that word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import lengths_to_offsets, iter_text_chunks, window_hashes
from touchline.llm.frames import (
    TEXT_KEY_TYPE,
    configure_arrow_batch_size,
    text_key,
    valid_utf8_text,
    row_struct,
    anti_join,
)
from touchline.llm.words import tokenize_normalized
from touchline.operators.lookup import LookupTable, adaptive_skew_join
from touchline.settings import IntSetting

# Seeds with more distinct benchmark contexts than this are treated as hot keys. This never affects results.
SEED_CONTEXTS = IntSetting("spark.touchline.llm.seedContexts", 64)

# Padding values for positions outside a text. They differ between the two sides so that padding never matches.
_DOCUMENT_FILLER, _ITEM_FILLER = 0, 1
_FILTER_BITS_PER_SEED = 256
_MOST_FILTER_BITS = 2**28
_FILTER_PROBES = 3
_HITS_PER_BATCH = 50_000


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap thresholds and seed masks for contamination detection.

    An overlap is `matches` equal words within `window` aligned words, or the same proportion of a shorter benchmark
    item. Items with fewer than `shortest_item` words must match in full, because partial matches are too common to be
    meaningful. `short_masks` is used for the remaining items that need fewer than `matches` words. The default masks
    have no false negatives: whichever quarter of the words is substituted, at least one mask avoids the substitutions.
    """

    window: int = 16
    matches: int = 12
    shortest_item: int = 8
    masks: Sequence[str] = (
        "111111",
        "11101011",
        "1100100111",
        "110001010011",
        "1011000010011",
        "1101000010101",
    )
    short_masks: Sequence[str] = (
        "11111",
        "101111",
        "111011",
        "10100111",
        "10110011",
        "11001011",
        "11010101",
    )

    def __post_init__(self) -> None:
        if not max(self.matches, *map(len, self.masks)) <= self.window <= 32:
            raise ValueError(
                "window must hold the matches and every mask, and be at most 32"
            )

    @property
    def lead(self) -> int:
        """The maximum offset, in words, of a seed from the start of its window or shorter item."""
        return max(
            length - len(mask)
            for length in range(1, self.window + 1)
            for mask in self.masks_for(length)
        )

    def needed(self, length: int) -> int:
        """Return how many words must match for an overlap with an item of `length` words (capped at `window`)."""
        return (
            length
            if self._is_exact(length)
            else math.ceil(length * self.matches / self.window)
        )

    def masks_for(self, length: int) -> Sequence[str]:
        """Return the masks used to find an item of `length` words (capped at `window`)."""
        if self._is_exact(length):
            return ("1" * length,)
        return self.short_masks if self.needed(length) < self.matches else self.masks

    def _is_exact(self, length: int) -> bool:
        return length < min(self.shortest_item, self.window)


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add a `contaminated` flag and the best overlap's `matched_words`, `item_id` and seed position (`first_word`).

    `documents` has `doc_id` and `text`, and `benchmark` has `item_id` and `text`. Full texts of any length are
    compared, ignoring case and punctuation. Ties are broken by the smallest item id, then the earliest position.

    Null or empty texts on either side never match. Each row is evaluated on its own text, even if its id is null or
    duplicated. Items with a null id still match and are reported with a null `item_id`. Existing columns with the same
    names as the new ones are replaced. Empty `documents` returns no rows, and an empty `benchmark` flags no documents.
    """
    row = row_struct(
        documents, "contaminated", "matched_words", "item_id", "first_word"
    )
    joined_df = adaptive_skew_join(
        documents.select(row, text_key()),
        _find_overlaps(documents, benchmark, seeds),
        "key",
        "left",
    )
    return joined_df.selectExpr(
        "row.*",
        "matched_words IS NOT NULL AS contaminated",
        "nvl(matched_words, 0) AS matched_words",
        "item_id",
        "first_word",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents that `with_contamination` would flag and return the rest unchanged."""
    contaminated_df = _find_overlaps(documents, benchmark, seeds).select("key")
    return anti_join(
        documents.select(row_struct(documents), text_key()), contaminated_df
    ).select("row.*")


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    seed_schema = "seed long, context array<int>, position long, length long"
    all_lengths = range(1, seeds.window + 1)
    min_matches = F.lit([seeds.needed(length) for length in all_lengths])[
        F.col("length") - 1
    ]
    find_seeds = partial(
        _extract_seeds,
        seeds=seeds,
        masks=_group_lengths_by_mask(seeds, all_lengths),
        filler=_ITEM_FILLER,
        bloom=None,
    )
    item_seeds = LookupTable.of(
        benchmark.select(
            F.col("item_id").cast("long").alias("key"), valid_utf8_text().alias("text")
        )
        .mapInArrow(find_seeds, f"key long, {seed_schema}")
        .groupBy(
            "seed", F.col("context").alias("item_context"), min_matches.alias("needed")
        )
        .agg(F.min("key").alias("item_id"), F.max("length").alias("length"))
    )
    index = replace(item_seeds, table=item_seeds.table.drop("length"))
    # Search documents of all lengths, but only with the masks that this benchmark's items use.
    masks = dict.fromkeys(
        _group_lengths_by_mask(
            seeds, item_seeds.table.agg(F.collect_set("length")).first()[0]
        ),
        all_lengths,
    )
    find_hits = partial(
        _extract_seeds,
        seeds=seeds,
        masks=masks,
        filler=_DOCUMENT_FILLER,
        bloom=_build_bloom_filter(index.table),
    )
    texts_df = configure_arrow_batch_size(documents).select(
        text_key(), valid_utf8_text().alias("text")
    )
    index, hits = _uncrowded(
        index,
        texts_df.mapInArrow(find_hits, f"key {TEXT_KEY_TYPE}, {seed_schema}"),
        seeds,
    )
    context_positions = range(seeds.lead + seeds.window)
    match_bitmask_sql = " + ".join(
        f"if(context[{i}] = item_context[{i}], {2**i}L, 0)" for i in context_positions
    )
    window_counts_sql = ", ".join(
        f"bit_count(agreement & {(2**seeds.window - 1) << start}L)"
        for start in range(seeds.lead + 1)
    )
    return (
        index.attach(hits, "seed")
        # Use a generator to block predicate pushdown into the join, which would duplicate the sum for each window.
        .selectExpr(
            "key",
            "position",
            "item_id",
            "needed",
            f"stack(1, {match_bitmask_sql}) AS agreement",
        )
        .withColumn("matched", F.expr(f"greatest(0, {window_counts_sql})"))
        .filter("matched >= needed")
        .groupBy("key")
        .agg(F.expr("min(struct(-matched AS rank, item_id, position)) AS best"))
        .selectExpr(
            "key",
            "-best.rank AS matched_words",
            "best.item_id",
            "best.position AS first_word",
        )
    )


def _group_lengths_by_mask(
    seeds: SpacedSeeds, lengths: Iterable[int]
) -> dict[str, list[int]]:
    """Map each mask used by the given item lengths to the lengths it applies to."""
    lengths_by_mask: dict[str, list[int]] = {}
    for length in sorted(lengths):
        for mask in seeds.masks_for(length):
            lengths_by_mask.setdefault(mask, []).append(length)
    return lengths_by_mask


def _uncrowded(
    index: LookupTable, hits: DataFrame, seeds: SpacedSeeds
) -> tuple[LookupTable, DataFrame]:
    """Reduce join skew by replacing each hot seed, on both sides, with extended seeds that include a context word."""
    seed_counts_df = index.table.groupBy("seed").agg(F.count("*").alias("crowd"))
    hot_seeds = LookupTable.of(
        seed_counts_df.filter(F.col("crowd") > SEED_CONTEXTS.of(hits.sparkSession))
    )
    if hot_seeds.table.isEmpty():
        return index, hits
    extended_df = _extend_seeds(
        hot_seeds.attach(index.table, "seed", "left_semi"), seeds
    )
    join_keys_sql = "if(crowd IS NULL, array(seed), transform(context, (word, place) -> xxhash64(seed, place, word)))"
    return (
        LookupTable.of(
            hot_seeds.attach(index.table, "seed", "left_anti").unionByName(extended_df)
        ),
        hot_seeds.attach(hits, "seed", "left").withColumn(
            "seed", F.explode(F.expr(join_keys_sql))
        ),
    )


def _extend_seeds(entries: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Index each context by every word that could be an overlap's rarest match among the seed's contexts.

    Such an overlap cannot match any rarer word, so rarer words are replaced with padding. Entries left with too few
    words are dropped, and entries that reduce to the same template are deduplicated.
    """
    entry_columns = ["seed", "item_context", "needed", "item_id"]
    words_df = entries.selectExpr(
        *entry_columns, "posexplode(item_context) AS (place, word)"
    )
    word_counts_df = words_df.groupBy("seed", "place", "word").agg(
        F.count_if(F.col("word") != _ITEM_FILLER).alias("holders")
    )
    masked_context_sql = f"zip_with(item_context, holders, (word, held) -> if(held >= least, word, {_ITEM_FILLER}))"
    window_starts_sql = (
        f"sequence(greatest(0, place - {seeds.window - 1}), least(place, {seeds.lead}))"
    )
    remaining_words_sql = f"size(filter(slice(holders, start + 1, {seeds.window}), held -> held >= least))"
    return (
        adaptive_skew_join(words_df, word_counts_df, ["seed", "place", "word"])
        .groupBy(*entry_columns)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, holders))).holders AS holders"
            )
        )
        .selectExpr("*", "posexplode(holders) AS (place, least)")
        .filter(
            f"least > 0 AND exists({window_starts_sql}, start -> {remaining_words_sql} >= needed)"
        )
        .selectExpr(
            "xxhash64(seed, place, item_context[place]) AS seed",
            f"{masked_context_sql} AS item_context",
            *entry_columns[2:],
        )
        .groupBy("seed", "item_context", "needed")
        .agg(F.min("item_id").alias("item_id"))
    )


def _build_bloom_filter(index: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the benchmark's seeds, capped at 32 MiB.

    A saturated filter lets more false positives reach the join, but never produces false negatives.
    """
    num_bits = min(
        _MOST_FILTER_BITS, _FILTER_BITS_PER_SEED << index.count().bit_length()
    )
    probes = (
        f"((seed & {num_bits - 1}) + {n} * shiftright(seed, 32)) & {num_bits - 1}"
        for n in range(_FILTER_PROBES)
    )
    nonzero_blocks = (
        index.selectExpr(f"explode(array({', '.join(probes)})) AS bit")
        .groupBy(F.expr("bit div 64 AS place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return index.sparkSession.sparkContext.broadcast(bloom)


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    def is_set(bits: np.ndarray) -> np.ndarray:
        return (bloom[(bits >> 6) & (len(bloom) - 1)] >> (bits & 63) & 1).astype(bool)

    indices = np.flatnonzero(is_set(hashes))
    for probe in range(1, _FILTER_PROBES):
        indices = indices[is_set(hashes[indices] + probe * (hashes[indices] >> 32))]
    return indices


def _extract_seeds(
    batches: Iterable[pa.RecordBatch],
    seeds: SpacedSeeds,
    masks: Mapping[str, Sequence[int]],
    filler: int,
    bloom: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Yield each mask's seeds from texts of the lengths it applies to, with context words padded by `filler`."""
    for chunk in iter_text_chunks(batches):
        words = tokenize_normalized(chunk["text"])
        word_counts = np.bincount(words.rows, minlength=len(chunk))
        offsets = lengths_to_offsets(word_counts + seeds.window)
        lengths = np.minimum(word_counts, seeds.window)
        padded_hashes = np.full(
            seeds.lead + offsets[-1] + seeds.window, filler, np.int64
        )
        padded_hashes[
            seeds.lead + np.arange(len(words.rows)) + seeds.window * words.rows
        ] = words.hashes()
        contexts = sliding_window_view(
            padded_hashes.astype(np.int32), seeds.lead + seeds.window
        )
        for mask, eligible_lengths in masks.items():
            is_eligible = np.isin(lengths, eligible_lengths)
            if not is_eligible.any():
                continue
            hashes = window_hashes(
                padded_hashes[seeds.lead :],
                [i for i, bit in enumerate(mask) if bit == "1"],
                offsets[-1],
            )
            candidates = (
                _probe_bloom_filter(hashes, bloom.value)
                if bloom
                else np.arange(len(hashes))
            )
            for start in range(0, len(candidates), _HITS_PER_BATCH):
                positions = candidates[start : start + _HITS_PER_BATCH]
                rows = np.searchsorted(offsets, positions, "right") - 1
                is_valid = is_eligible[rows] & (
                    positions - offsets[rows] + len(mask) <= word_counts[rows]
                )
                positions = positions[is_valid]
                rows = rows[is_valid]
                context = pa.FixedSizeListArray.from_arrays(
                    contexts[positions].ravel(), contexts.shape[1]
                )
                yield pa.record_batch(
                    {
                        "key": chunk["key"].take(rows),
                        "seed": hashes[positions],
                        "context": context.cast(pa.list_(pa.int32())),
                        "position": positions - offsets[rows],
                        "length": lengths[rows],
                    }
                )
