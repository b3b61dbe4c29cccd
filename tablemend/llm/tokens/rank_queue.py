"""BPE merging with a bucket priority queue, in near-linear time in the pre-token length.

The tokens of all pre-tokens share one doubly linked list. Each rank has a bucket of candidate
merge positions, and a hierarchical bitmap tracks the non-empty buckets. Deletion is lazy: entries
invalidated by an adjacent merge stay in the queue and are skipped when their bucket is popped.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemend.llm.arrays import flatten_bytes, list_column

_NO_RANK = np.iinfo(np.int32).max


class RankQueue:
    """Bucket queue of positions by rank. Each bitmap has a bit per 64-bit word of the next."""

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._bitmaps = [[0] * -(-num_ranks // 64)]
        while len(self._bitmaps[0]) > 1:
            self._bitmaps.insert(0, [0] * -(-len(self._bitmaps[0]) // 64))

    def __bool__(self) -> bool:
        return self._bitmaps[0][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        """Add positions to the bucket for ``rank``."""
        self._buckets.setdefault(rank, []).append(positions)
        for bitmap in reversed(self._bitmaps):
            rank, bit = divmod(rank, 64)
            bitmap[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Pop the lowest rank and its positions, using one find-first-set per bitmap."""
        rank = 0
        for bitmap in self._bitmaps:
            word = bitmap[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for bitmap in reversed(self._bitmaps):
            index, bit = divmod(index, 64)
            bitmap[index] ^= 1 << bit
            if bitmap[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class MergeTable:
    """Rank lookup for tokens and for token pairs whose concatenation is in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.tokens = pa.array(list(ranks), pa.large_binary())
        self.token_ranks = pa.array(list(ranks.values()), pa.int32())
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, _NO_RANK)]
        ).T.copy()

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged rank of each token pair, or ``_NO_RANK`` if it cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_RANK)


def merge_pretokens(table: MergeTable, pretokens: pa.Array) -> pa.Array:
    """Encode each pre-token by vocabulary lookup, falling back to merging lowest rank first."""
    vocab_ids = table.token_ranks.take(pc.index_in(pretokens, table.tokens))
    in_vocab = vocab_ids.is_valid()
    data, offsets = flatten_bytes(
        pc.if_else(in_vocab, pc.binary_slice(pretokens, 0, 1), pretokens)
    )
    tokens = table.byte_ranks[data]
    tokens[offsets[np.flatnonzero(in_vocab)]] = vocab_ids.drop_null()

    # Insert an unmergeable separator before each pre-token and after the last one.
    tokens = _TokenList(table, np.insert(tokens, offsets, table.size)).merge_all()
    separators = tokens == table.size
    return list_column(
        tokens[~separators], np.flatnonzero(separators) - np.arange(len(offsets))
    )


class _TokenList:
    def __init__(self, table: MergeTable, tokens: np.ndarray):
        self._table = table
        self._tokens = tokens
        self._queue = RankQueue(table.size)
        positions = np.arange(len(tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pair_ranks = np.full_like(tokens, _NO_RANK)
        for batch in np.array_split(positions[:-1], 1 + len(positions) // 500_000):
            self._enqueue(batch, table.joined(tokens[batch], tokens[batch + 1]))

    def merge_all(self) -> np.ndarray:
        while self._queue:
            rank, positions = self._queue.pop()
            valid_positions = positions[self._pair_ranks[positions] == rank]
            if len(valid_positions):
                valid_positions.sort()
                self._merge(rank, valid_positions)
        return self._tokens[self._tokens != _NO_RANK]

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        """Merge pairs at the sorted positions, equivalent to merging sequentially left to right."""
        starts = self._without_overlaps(candidates)
        left_ranks, right_ranks, is_adjacent = self._new_pairs(rank, starts)
        has_priority = np.minimum(left_ranks, right_ranks) < rank
        if has_priority.any():
            # A new pair must merge before those to its right. Trained vocabularies never hit this.
            starts = starts[: has_priority.argmax() + 1]
            self._queue.push(rank, candidates[candidates > starts[-1]])
            left_ranks, right_ranks, is_adjacent = self._new_pairs(rank, starts)

        right_positions = self._after[starts]
        self._tokens[starts] = rank
        self._tokens[right_positions] = self._pair_ranks[right_positions] = _NO_RANK
        self._after[starts] = next_positions = self._after[right_positions]
        self._before[next_positions] = starts
        self._enqueue(
            np.concatenate([self._before[starts], starts[~is_adjacent]]),
            np.concatenate([left_ranks, right_ranks[~is_adjacent]]),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each overlapping run (e.g. ``aaaa``), starting from the left."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _new_pairs(self, rank: int, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each merge's left and right pair ranks and whether the next merge is adjacent."""
        next_positions = self._after[self._after[starts]]
        is_adjacent = np.zeros(len(starts), bool)
        is_adjacent[:-1] = next_positions[:-1] == starts[1:]
        left = self._tokens[self._before[starts]]
        merged = np.int32(rank)
        left[1:][is_adjacent[:-1]] = merged
        get_ranks = self._table.joined
        return (
            get_ranks(left, merged),
            get_ranks(merged, self._tokens[next_positions]),
            is_adjacent,
        )

    def _enqueue(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._pair_ranks[positions] = ranks
        order = np.flatnonzero(ranks != _NO_RANK)
        if len(order):
            order = order[ranks[order].argsort()]
            positions, ranks = positions[order], ranks[order]
            boundaries = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
            for start, stop in pairwise([0, *boundaries, len(ranks)]):
                self._queue.push(ranks.item(start), positions[start:stop])
