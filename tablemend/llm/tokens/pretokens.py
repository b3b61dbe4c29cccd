"""Pre-tokenization for byte-level BPE. Tokens never cross a pre-token boundary."""

from __future__ import annotations

import numpy as np

from tablemend.llm.characters import SPACE, classify_bytes

# The standard byte-level BPE split pattern and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def find_pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes at which a ``SPLIT_PATTERN`` match starts.

    Each boundary depends on only a few nearby characters, so the computation is vectorized.
    """
    classes = classify_bytes(data)
    is_space = classes == SPACE
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True

    is_start = is_text_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

    # The last character of a whitespace run starts a new pre-token if more text follows.
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    return is_start[:-1]
