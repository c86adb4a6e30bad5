from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    run_corpus_sql,
    documents,
    generate_text,
    load_sample_texts,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import LARGE_SCALE_CONF, configured
from touchline.llm import decontamination, queries
from touchline.llm.decontamination import (
    SEED_CONTEXTS,
    SpacedSeeds,
    drop_contaminated,
    with_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def max_window_matches(doc_words: list[str], item_words: list[str]) -> int:
    """Return the maximum number of matching words in a 16-word window, across all alignments."""
    match_matrix = np.array(doc_words)[:, None] == np.array(item_words)
    diagonals = (
        match_matrix.diagonal(offset)
        for offset in range(1 - len(doc_words), len(item_words))
    )
    return max(np.convolve(diagonal, np.ones(16, int)).max() for diagonal in diagonals)


def max_qualifying_overlap(doc_words: list[str], items: list[list[str]]) -> int:
    """Return the highest window match count that meets the contamination threshold, or 0 if none does.

    The threshold is 75% of 16 words, or of the item's length if shorter. Items under 8 words must match in full.
    """
    windows = (
        (max_window_matches(doc_words, item), min(len(item), 16)) for item in items
    )
    return max(
        (
            count
            for count, length in windows
            if count >= length * (1 if length < 8 else 0.75)
        ),
        default=0,
    )


def test_spaced_seeds_tolerate_any_four_substitutions():
    seeds = SpacedSeeds()
    mask_placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in seeds.masks
        for start in range(seeds.window - len(mask) + 1)
    ]
    for replaced_positions in combinations(
        range(seeds.window), seeds.window - seeds.matches
    ):
        assert any(
            placement.isdisjoint(replaced_positions) for placement in mask_placements
        ), replaced_positions


def test_edited_passage_detection_matches_brute_force(spark, large_scale_plans):
    rng = random.Random(0)
    items = [words(length, length) for length in (12, 13, 14, 15, 16, 20, 40)]
    texts = []
    for seed in range(400):
        item = rng.choice(items)
        passage = item[rng.randrange(len(item) - 11) :][: rng.randint(12, 20)]
        for position in rng.sample(
            range(len(passage)), rng.randint(0, len(passage) - 10)
        ):
            passage[position] = "edited"
        texts.append(
            words(rng.choice([0, 1, 9]), 1000 + seed)
            + passage
            + words(rng.choice([0, 9]), 2000 + seed)
        )
    result_df = with_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA),
    )
    expected = [max_qualifying_overlap(text, items) for text in texts]
    assert [row.matched_words for row in sorted(result_df.collect())] == expected
    assert 100 < sum(count >= 12 for count in expected) < 300


@pytest.mark.parametrize("settings", [{}, {SEED_CONTEXTS.key: "0"}])
def test_detects_short_items_with_substitutions_at_any_position(spark, settings):
    # The edited passages are synthetic.
    items, texts = [words(length, length) for length in range(1, 16)], []
    for item in items:
        max_substitutions = len(item) // 4
        for replaced_positions in [
            (),
            *combinations(range(len(item)), max_substitutions),
            range(max_substitutions + 1),
        ]:
            passage = [
                "edited" if position in replaced_positions else word
                for position, word in enumerate(item)
            ]
            texts += [passage, words(len(texts) % 13, 1000) + passage + words(3, 2000)]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    with configured(spark, settings):
        actual = with_contamination(
            docs_df, table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
        ).collect()
    assert [row.matched_words for row in sorted(actual)] == [
        max_qualifying_overlap(text, items) for text in texts
    ]


def test_extending_hot_seeds_does_not_change_results(spark):
    rng = random.Random(1)
    template = words(14, 1)
    common_words = words(4, 2)
    items = [
        rng.choices(common_words, k=rng.choice([0, 3]))
        + template[: rng.choice([7, 10, 14])]
        + words(n % 9, 100 + n)
        for n in range(90)
    ]
    texts = []
    for seed in range(120):
        passage = list(rng.choice(items))
        for position in rng.sample(range(len(passage)), rng.randint(0, 5)):
            passage[position] = rng.choice(common_words)
        texts.append(
            words(rng.choice([0, 5]), 1000 + seed)
            + passage
            + words(rng.choice([0, 5]), 2000 + seed)
        )
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)

    def collect_results(settings: dict[str, str]) -> list:
        with configured(spark, settings):
            return sorted(with_contamination(docs_df, benchmark_df).collect())

    baseline = collect_results({SEED_CONTEXTS.key: "1000000"})
    assert 20 < sum(row.contaminated for row in baseline) < 100
    assert (
        collect_results({SEED_CONTEXTS.key: "0"})
        == collect_results(LARGE_SCALE_CONF | {SEED_CONTEXTS.key: "8"})
        == baseline
    )


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    def record_candidate_count(*args):
        index, hits = original_fn(*args)
        candidate_counts.append(index.attach(hits, "seed").count())
        return index, hits

    candidate_counts = []
    original_fn = decontamination._uncrowded
    template = generate_text(9, 0)
    monkeypatch.setattr(decontamination, "_uncrowded", record_candidate_count)
    benchmark_rows = [(n, f"{template} {generate_text(12, n)}") for n in range(1, 1001)]
    doc_rows = [(n, f"{template} {generate_text(12, n)}") for n in range(1000, 1500)]
    result_df = with_contamination(
        documents(spark, doc_rows), table(spark, benchmark_rows, BENCHMARK_SCHEMA)
    )
    assert result_df.filter("contaminated").select("doc_id", "item_id").collect() == [
        (1000, 1000)
    ]
    assert candidate_counts[0] < len(doc_rows)


def test_query_flags_verbatim_passages_but_not_unrelated_texts(spark, medium_dir):
    def extract_ngrams(text: str | None, n: int) -> set[tuple[str, ...]]:
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(tokens[start:] for start in range(n))))

    items = run_corpus_sql("SELECT text FROM benchmark", medium_dir)["text"].to_pylist()
    long_ngrams, short_ngrams = (
        set().union(*(extract_ngrams(item, n) for item in items)) for n in (12, 5)
    )
    texts = load_sample_texts(medium_dir)
    is_contaminated = dict(
        queries.benchmark_contamination(spark, medium_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert is_contaminated.keys() == texts.keys() and any(is_contaminated.values())
    for doc_id, text in texts.items():
        assert (
            bool(extract_ngrams(text, 12) & long_ngrams)
            <= is_contaminated[doc_id]
            <= bool(extract_ngrams(text, 5) & short_ngrams)
        )


def test_decontamination_handles_edge_cases(spark):
    long_item = generate_text(30, 1)
    medium_item = generate_text(9, 2)
    short_item = generate_text(7, 3)
    null_id_item = generate_text(20, 4)
    benchmark_rows = [
        (8, long_item),
        (5, long_item),
        (5, long_item),
        (6, medium_item),
        (7, short_item),
        (None, null_id_item),
        (9, None),
        (10, ""),
    ]
    benchmark_df = with_conflicting_columns(
        table(spark, benchmark_rows, BENCHMARK_SCHEMA), "doc_id"
    )
    cases = [
        (1, None, 0, None),
        (2, "", 0, None),
        (3, f"{generate_text(200_000, 5)} {long_item}", 16, 5),
        (4, long_item.upper().replace(" ", ",\n"), 16, 5),
        (4, generate_text(30, 6), 0, None),
        (None, f"so {medium_item}", 9, 6),
        (None, short_item, 7, 7),
        (5, null_id_item, 16, None),
        (5, null_id_item, 16, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "item_id", "seed"
    )
    actual = (
        with_contamination(docs_df, benchmark_df)
        .select("doc_id", "text", "matched_words", "item_id")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == sorted(cases, key=str)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.columns == docs_df.columns
    assert {row[:2] for row in filtered_df.collect()} == {
        case[:2] for case in cases if not case[2]
    }
    assert drop_contaminated(
        docs_df, table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(cases)
    assert with_contamination(documents(spark, []), benchmark_df).isEmpty()
