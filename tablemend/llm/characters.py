"""Executor-side classification of UTF-8 bytes as letters, numbers, whitespace or other."""

from __future__ import annotations

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_UNKNOWN, LETTER, NUMBER, SPACE, OTHER = range(5)

_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}

_class_cache = np.zeros(0x110000, np.uint8)


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character containing each byte. The input must be valid UTF-8."""
    classes = _classify_code_points(np.arange(256, dtype="<u4"))[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = np.repeat(
        _classify_code_points(code_points),
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify and cache code points, using ``tokenizers`` regexes to match its Unicode version."""
    uncached = np.unique(code_points[_class_cache[code_points] == _UNKNOWN])
    if len(uncached):
        text = uncached.tobytes().decode("utf-32-le")
        classes = np.full(len(uncached), OTHER)
        for char_class, pattern in _PATTERNS.items():
            for _, (start, end) in Split(
                Regex(pattern), "removed", True
            ).pre_tokenize_str(text):
                classes[start:end] = char_class
        _class_cache[uncached] = classes
    return _class_cache[code_points]
