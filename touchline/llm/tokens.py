"""Tokenize documents and split their token ids into pieces of bounded length."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from touchline.llm.arrays import (
    binary_slices,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from touchline.llm.frames import select_id_and_text, configure_arrow_batch_size

# The pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookup table of whether each byte can start a whitespace character in UTF-8.
_MAY_BE_SPACE = np.array(
    [byte <= 0x20 or byte in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_CHUNK_BYTES = 4 * 2**20


def tokenize_into_pieces(
    documents_df: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, zero-based `piece`, `start` and `length` in tokens, `ids`.

    Each text is encoded in full without adding special tokens, and `eos_token_id` is appended. Only documents longer
    than `capacity` are split: the first piece holds the remainder and the rest are full. `ids` holds little-endian
    unsigned 32-bit integers. `tokenizer_file` uses the `tokenizers` JSON format and is only needed on the driver.

    A null or empty text encodes to just `eos_token_id`. Every row is treated as a document, even if its `doc_id` is
    null or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_config = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in tokenizer_config["added_tokens"]]
    broadcast_state = documents_df.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json, "ranks": _byte_ranks(tokenizer_config)}
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            token_ids, token_counts = _encode(
                chunk["text"].fill_null(""), broadcast_state.value, added_tokens
            )
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(token_ids, np.cumsum(token_counts), eos_token_id),
                token_counts + 1,
                capacity,
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return configure_arrow_batch_size(select_id_and_text(documents_df)).mapInArrow(
        tokenize, schema
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    rows = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    columns = [
        doc_ids.take(rows),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
    ]
    packed_ids = binary_slices(token_ids, lengths_to_offsets(lengths))
    return pa.record_batch(
        [*columns, packed_ids], names=["doc_id", "piece", "start", "length", "ids"]
    )


def _encode(
    texts: pa.Array, tokenizer_state: dict[str, Any], added_tokens: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and each text's token count. Each worker caches encoders in the broadcast value."""
    if tokenizer_state["ranks"] and not any(
        pc.any(pc.match_substring(texts, token)).as_py() for token in added_tokens
    ):
        if "merger" not in tokenizer_state:
            tokenizer_state["merger"] = tiktoken.Encoding(
                "corpus",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=tokenizer_state["ranks"],
                special_tokens={},
            )
        return _encode_by_word(texts, tokenizer_state["merger"])
    if "tokenizer" not in tokenizer_state:
        tokenizer_state["tokenizer"] = tokenizer = Tokenizer.from_str(
            tokenizer_state["definition"]
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
    return _flatten_token_ids(
        [
            tokenizer_state["tokenizer"].encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
    )


def _encode_by_word(
    texts: pa.Array, encoder: tiktoken.Encoding
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct word only once. This is safe because no byte-level token crosses the space before a word."""
    data, text_offsets = get_bytes_and_offsets(texts)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~_MAY_BE_SPACE[data[space_offsets + 1]]]] = is_boundary[
        text_offsets
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = binary_slices(data, word_offsets).view(pa.string()).dictionary_encode()
    token_ids, token_counts = _flatten_token_ids(
        map(encoder.encode_ordinary, words.dictionary.to_numpy(zero_copy_only=False))
    )
    encoded_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(token_counts), token_ids
    ).take(words.indices)
    return encoded_words.values.to_numpy(), np.diff(
        encoded_words.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
    )


def _flatten_token_ids(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    token_ids, token_counts = array("I"), []
    for sequence in sequences:
        token_ids.fromlist(sequence)
        token_counts.append(len(sequence))
    return np.array(token_ids, "<u4"), np.array(token_counts, np.int64)


def _byte_ranks(tokenizer_config: dict[str, Any]) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids increase in merge order; otherwise return None.

    `tiktoken` produces the same ids for such a vocabulary, several times faster.
    """
    model = tokenizer_config["model"]
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or tokenizer_config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
    ):
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
        return None
    # In the vocabulary, printable bytes map to themselves and the rest map to code points starting at U+0100.
    non_printable_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    code_point_to_byte = {256 + i: byte for i, byte in enumerate(non_printable_bytes)}
    tokens = chain(
        (token for token in model["vocab"] if len(token) == 1), merged_tokens
    )
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
    return ranks if len(ranks) == 256 + len(merged_tokens) else None
