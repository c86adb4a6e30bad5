from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    generate_text,
    load_sample_texts,
    table,
    with_conflicting_columns,
)
from touchline.llm import queries
from touchline.llm.packing import assemble_sequences, pack_pieces
from touchline.llm.packing_plan import (
    _enumerate_full_patterns,
    fit_patterns,
    non_negative_least_squares,
    plan_packing,
)
from touchline.llm.tokens import tokenize_into_pieces

PIECE_SCHEMA = "doc_id long, piece int, length long"
EDGE_CASE_TEXTS = [
    None,
    "",
    "  leading and trailing  \n\n \t",
    "it's we'll 'd 12345 a\u00a0b \u2003c \u3000 d \x85e \x1cf \x00 € — 日本語 🙂 e\u0301",
    "a" * 30_000,
    generate_text(20_000, 0),
]


def validate_and_count_sequences(pieces: list[Row], capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths: dict[int, int] = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_pattern_packing_preserves_tokens_with_near_optimal_sequence_count(
    spark, medium_dir
):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    expected = []
    for doc_id, text in load_sample_texts(medium_dir).items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    packed_rows = queries.pattern_packing(spark, medium_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert validate_and_count_sequences(packed_rows, 2048) <= 1.01 * math.ceil(
        sum(row.length for row in packed_rows) / 2048
    )


@pytest.mark.parametrize(
    ("vocabulary", "more"),
    [
        ("byte_bpe_50k", []),
        ("byte_bpe_50k", ["a <|endoftext|> b"]),
        ("word_bpe_49k", []),
    ],
)
def test_edge_case_token_ids_match_reference_tokenizer(spark, vocabulary, more):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], f"{vocabulary}.json")
    texts = EDGE_CASE_TEXTS + more
    ids_by_doc = defaultdict(list)
    for piece in sorted(
        tokenize_into_pieces(
            with_conflicting_columns(documents(spark, enumerate(texts)), "ids"),
            tokenizer_file,
            64,
        ).collect()
    ):
        assert piece.start == len(ids_by_doc[piece.doc_id]) and (
            piece.length == 64 or piece.piece == 0
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert list(ids_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_pieces_round_trip_through_assembled_sequences(spark):
    docs_df = documents(
        spark,
        [
            *((n, generate_text(n, n)) for n in range(30)),
            (3, "again"),
            (3, "again"),
            (None, None),
        ],
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, queries.default_tokenizer_file(), 32), 32
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(pieces := packed_df.collect(), 32) == len(
        sequences
    )
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_duplicate_equal_length_pieces_get_distinct_positions(spark, large_scale_plans):
    pieces_df = with_conflicting_columns(
        table(spark, [(n % 50 or None, 0, 3) for n in range(900)], PIECE_SCHEMA),
        "offset",
        "number",
        "first",
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert sorted(packed_df.columns) == sorted([*pieces_df.columns, "sequence_id"])
    assert validate_and_count_sequences(packed_df.collect(), 10) == 300


def test_empty_input_and_invalid_lengths(spark):
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), queries.default_tokenizer_file())
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark, [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)], PIECE_SCHEMA
            ),
            10,
        )


def test_non_negative_least_squares_is_optimal():
    counts = np.append(0, np.random.default_rng(0).integers(0, 1000, 40)).astype(float)
    patterns = _enumerate_full_patterns(counts)
    selected, weights = non_negative_least_squares(patterns, counts)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=len(counts))[1:] for pattern in patterns]
    )
    neg_gradient = pattern_matrix @ (counts[1:] - weights @ pattern_matrix[selected])
    assert (
        weights.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[selected]).max() < 1e-5
    )


def test_fit_patterns_outperforms_greedy_longest_first():
    # Greedy longest-first packing would pair up the length-4 pieces and need 1,167 sequences.
    remaining = Counter({4: 1000, 3: 2000})
    assert [
        (dict(runs), num_sequences)
        for runs, num_sequences in fit_patterns(remaining, 10)
    ] == [({4: 1, 3: 2}, 1000)]
    assert not +remaining


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(st.sampled_from([1, 7, 100, 2048, 2049]), st.data())
def test_packing_plan_preserves_length_histogram(capacity, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**11), max_size=25)
    )
    packed_counts: Counter[int] = Counter()
    for runs, num_sequences in plan_packing(histogram, capacity):
        assert (
            num_sequences > 0
            and 0 < sum(length * count for length, count in runs) <= capacity
        )
        for length, count in runs:
            packed_counts[length] += count * num_sequences
    assert packed_counts == histogram
