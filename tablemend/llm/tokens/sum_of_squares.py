"""Online bin packing with the sum-of-squares algorithm.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006. An array counts the
open windows (bins) at each fill level, and each document is assigned to the level that minimizes
the sum of squared counts. This keeps many gap sizes available, so later documents can fit exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np


class Piece(NamedTuple):
    """A contiguous slice of a document's token IDs, beginning at offset ``start``."""

    document: object
    document_length: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split after ``length`` tokens, copying the head so it does not retain the full array."""
        head = self._replace(ids=self.ids[:length].copy())
        return head, self._replace(
            start=self.start + len(head.ids), ids=self.ids[length:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Packs a stream of documents into windows of ``capacity`` tokens.

    A partially filled window is closed when more than ``max_open`` are open or the stream ends.
    If its gap is at least ``min_gap``, it is first filled with tokens from the least full windows.
    """

    def __init__(self, capacity: int, max_open: int, min_gap: int):
        self._capacity = capacity
        self._max_open = max_open
        self._min_gap = max(min_gap, 1)
        self._counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[Window]] = defaultdict(list)
        self._open = 0

    def pack(self, documents: Iterable[Piece]) -> Iterator[Window]:
        """Pack the documents, yielding each window as soon as it is closed."""
        for remainder in documents:
            while len(remainder.ids):
                piece, remainder = remainder.cut(self._capacity)
                level = self._best_level(len(piece.ids))
                window = self._take(level) if level else []
                window.append(piece)
                if level + len(piece.ids) == self._capacity:
                    yield window
                else:
                    self._put(level + len(piece.ids), window)
            if self._open > self._max_open:
                yield self._close_fullest()
        while self._open:
            yield self._close_fullest()

    def _best_level(self, size: int) -> int:
        """Return the lowest-cost fill level, or 0 for a new window. Ties go to the highest."""
        max_level = self._capacity - size
        source_counts = self._counts[: max_level + 1]
        target_counts = self._counts[size:]
        cost_delta = (2 * target_counts + 1) - (2 * source_counts - 1)
        # Empty and full windows do not contribute to the sum of squares.
        cost_delta[0] -= 1
        cost_delta[max_level] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return max_level - int(cost_delta[::-1].argmin())

    def _close_fullest(self) -> Window:
        level = max(self._windows)
        window = self._take(level)
        gap = self._capacity - level
        while gap >= self._min_gap and self._open:
            source_level = min(self._windows)
            source_window = self._take(source_level)
            piece, remainder = source_window.pop().cut(gap)
            window.append(piece)
            gap -= len(piece.ids)
            if len(remainder.ids):
                source_window.append(remainder)
            if source_window:
                self._put(source_level - len(piece.ids), source_window)
        return window

    def _take(self, level: int) -> Window:
        self._counts[level] -= 1
        self._open -= 1
        return (
            self._windows[level] if self._counts[level] else self._windows.pop(level)
        ).pop()

    def _put(self, level: int, window: Window) -> None:
        self._counts[level] += 1
        self._open += 1
        self._windows[level].append(window)
