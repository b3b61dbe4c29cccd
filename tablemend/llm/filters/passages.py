"""Passage splitting and numeric feature extraction, run on executors."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa

from tablemend.llm.arrays import (
    binary_column,
    distinct_values,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)

PASSAGE_WORDS = 64

# Bytes in the same group share a histogram bin. Control characters form one additional group.
_BYTE_GROUPS = [
    *(
        text.encode()
        for text in (ascii_lowercase, "aeiou", ascii_uppercase, digits, " ", "\n")
    ),
    *(char.encode() for char in punctuation),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
]
_GROUP_OF_BYTE = np.array(
    [
        max(i if byte in group else 0 for i, group in enumerate(_BYTE_GROUPS, 1))
        for byte in range(256)
    ]
)
_IS_WHITESPACE = np.isin(np.arange(256), list(whitespace.encode()))

_MAX_WORD_LENGTH = 16
_NUM_OTHER_FEATURES = 4

NUM_FEATURES = len(_BYTE_GROUPS) + 1 + _MAX_WORD_LENGTH + _NUM_OTHER_FEATURES


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``NUM_FEATURES`` features per passage, and each text's passage offsets.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text without
    words yields one passage. The features are the relative frequencies of byte groups, word
    lengths and three kinds of repetition, plus the passage length.
    """
    data, offsets = flatten_bytes(texts)
    is_space = _IS_WHITESPACE[data]
    is_start = np.append(True, is_space)
    is_start[offsets] = True
    word_starts = np.flatnonzero(is_start[:-1] & ~is_space)
    word_bounds = np.flatnonzero(is_start[np.append(~is_space, True)])
    word_ids = distinct_values(binary_column(data[~is_space], word_bounds))[1].astype(
        np.int64
    )

    word_offsets = np.searchsorted(word_starts, offsets)
    text_ids = offsets_to_row_indices(word_offsets)
    word_counts = np.diff(word_offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    passage_offsets = lengths_to_offsets(passage_counts)
    positions = np.arange(len(word_ids)) - word_offsets[text_ids]
    passage_ids = (
        passage_offsets[text_ids]
        + positions * passage_counts[text_ids] // word_counts[text_ids]
    )

    passage_bounds = np.full(passage_offsets[-1] + 1, len(data))
    np.minimum.at(passage_bounds, passage_ids, word_starts)
    passage_bounds[passage_offsets] = offsets

    def compute_frequencies(
        rows: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_bins + bins, minlength=passage_offsets[-1] * num_bins
        )
        counts = counts.reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    lag1, lag2 = (
        np.where(positions >= lag, np.roll(word_ids, lag), -1) for lag in (1, 2)
    )
    repeat_masks = (
        word_ids == lag1,
        _is_duplicate(passage_ids, word_ids),
        _is_duplicate(text_ids, lag2, lag1, word_ids),
    )
    features = [
        compute_frequencies(
            offsets_to_row_indices(passage_bounds),
            _GROUP_OF_BYTE[data],
            len(_BYTE_GROUPS) + 1,
        ),
        compute_frequencies(
            passage_ids,
            np.diff(word_bounds).clip(max=_MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        *(compute_frequencies(passage_ids, mask, 2)[:, 1] for mask in repeat_masks),
        np.bincount(passage_ids, minlength=passage_offsets[-1]) / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(features)).astype(np.float32), passage_offsets


def _is_duplicate(*key_columns: np.ndarray) -> np.ndarray:
    """Flag rows whose composite key appeared in an earlier row, comparing by 64-bit hash."""
    hashes = np.zeros(len(key_columns[0]), np.int64)
    for values in key_columns:
        hashes = (hashes + values) * 0x2545F4914F6CDD1D
    key_ids = distinct_values(pa.array(hashes))[1]
    return key_ids <= np.maximum.accumulate(np.append(-1, key_ids))[:-1]
