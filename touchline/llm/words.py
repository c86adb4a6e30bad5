"""Tokenize batches of texts with dictionary encoding, so that expensive steps run once per distinct token."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchline.llm.arrays import binary_slices, get_bytes_and_offsets

# Byte lookup table: lowercases ASCII letters, maps non-alphanumeric ASCII to a space and leaves other bytes unchanged.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        b if b > 127 else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ],
    "u1",
)
# Latin-1 spaces and symbols, general punctuation and CJK punctuation. Each entry holds the inclusive range of the first
# two UTF-8 bytes and the encoded length in bytes.
_MULTIBYTE_SEPARATORS = ((0xC280, 0xC2BF, 2), (0xE280, 0xE281, 3), (0xE380, 0xE380, 3))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts: each token's index in `vocabulary` and its source row."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each token occurrence."""
        return hash_words(self.vocabulary)[self.codes]


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    ).view(np.int64)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = token_lists.flatten().dictionary_encode()
    return _drop_empty_tokens(token_lists, encoded, encoded.dictionary)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace and punctuation into lowercase, NFKD-normalized alphanumeric tokens."""
    data, offsets = get_bytes_and_offsets(texts)
    token_lists = pc.ascii_split_whitespace(
        binary_slices(_normalize_bytes(data), offsets).view(pa.string())
    )
    encoded = token_lists.flatten().dictionary_encode()
    is_non_ascii = pc.invert(pc.string_is_ascii(encoded.dictionary))
    normalized = pc.utf8_lower(
        pc.utf8_normalize(encoded.dictionary.filter(is_non_ascii), "NFKD")
    )
    stripped = pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", "")
    return _drop_empty_tokens(
        token_lists,
        encoded,
        pc.replace_with_mask(encoded.dictionary, is_non_ascii, stripped),
    )


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    normalized = _BYTE_NORMALIZATION_TABLE[data]
    lead_offsets = np.flatnonzero(data >= 0xC2)
    prefixes = data[lead_offsets].astype(np.uint16) << 8 | data[lead_offsets + 1]
    for low, high, length in _MULTIBYTE_SEPARATORS:
        normalized[
            lead_offsets[(low <= prefixes) & (prefixes <= high), None]
            + np.arange(length)
        ] = ord(" ")
    return normalized


def _drop_empty_tokens(
    token_lists: pa.ListArray, encoded: pa.DictionaryArray, vocabulary: pa.Array
) -> TokenizedTexts:
    codes = encoded.indices.to_numpy()
    is_non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        vocabulary,
        codes[is_non_empty],
        pc.list_parent_indices(token_lists).to_numpy()[is_non_empty],
    )
