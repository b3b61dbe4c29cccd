"""Byte-level BPE as a deterministic finite-state transducer from bytes to token counts.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of the tokens ending at a given
byte, only one can therefore follow the last token of the preceding text, so a text's token count
can be derived from that of a prefix at most one token shorter.

A state is the set of candidate start positions for an incomplete token. The state space is finite
but too large to enumerate, so transitions are compiled lazily and cached in a lookup table.
"""

from __future__ import annotations

import marshal
from collections.abc import Sequence

import numpy as np

START = 0

# Flag added to the first byte of a pre-token. Resets the state to ``START`` before it is read.
RESTART = 256

# A transition packs its target state in the high bits and its count in the low bits. Counts can be
# negative because a byte can merge tokens already counted. Zero marks an uncompiled transition.
_COUNT_BITS = 9
_COUNT_BIAS = 1 << _COUNT_BITS - 1

_NO_TOKEN = -1
_TRIE_ROOT = 0

# A candidate start position for an incomplete token: the trie node for the bytes read since that
# position, the last token before it, and the change in token count since then.
Opening = tuple[int, int, int]


class CountingTransducer:
    """Counts BPE tokens. Each of ``merges`` must combine bytes or tokens from earlier merges.

    ``trim`` clears the transition table once it holds ``max_states`` states (about 350 bytes each).
    """

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_states: int = 500_000
    ):
        self._max_states = max_states
        self._parts: list[tuple[int, int] | None] = [None] * 256
        self._merged: dict[tuple[int, int], int] = {}
        vocab = {bytes([byte]): byte for byte in range(256)}
        for left, right in merges:
            pair = vocab.get(left), vocab.get(right)
            if None not in pair and self._stay_apart(*pair):
                vocab[left + right] = self._merged[pair] = len(self._parts)
                self._parts.append(pair)

        prefixes = {token[:end] for token in vocab for end in range(len(token))}
        nodes = {text: node for node, text in enumerate(sorted(prefixes.union(vocab)))}
        self._children = {
            nodes[text[:-1]] << 8 | text[-1]: nodes[text] for text in nodes if text
        }
        self._token_at = [vocab.get(text, _NO_TOKEN) for text in nodes]
        self._can_grow = [text in prefixes for text in nodes]
        self._clear()

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its entry state and return the exit states and token counts."""
        counts = np.full(len(chunks), -_COUNT_BIAS * chunks.shape[1])
        for symbols in chunks.T.astype(np.intp, order="C"):
            keys = states * (symbols < RESTART) << 8 | symbols & 255
            transitions = self._moves.take(self._pages.take(keys >> 4) + (keys & 15))
            if not transitions.all():
                missing = np.flatnonzero(transitions == 0)
                transitions[missing] = [
                    self._compile(key) for key in keys[missing].tolist()
                ]
            states = transitions >> _COUNT_BITS
            counts += transitions & (1 << _COUNT_BITS) - 1
        return states, counts

    def trim(self, state: int) -> int:
        """Clear the table if full and return the ID of ``state``, the only state preserved."""
        if len(self._states) < self._max_states:
            return state
        candidates = marshal.loads(self._states[state])
        self._clear()
        return self._number(candidates)

    def _step(self, candidates: list[Opening], byte: int) -> tuple[list[Opening], int]:
        active, last_token, emitted = [], _NO_TOKEN, 0
        for node, previous, delta in candidates:
            child = self._children.get(node << 8 | byte)
            if child is None:
                continue
            token = self._token_at[child]
            if (
                last_token == _NO_TOKEN
                and token != _NO_TOKEN
                and self._stay_apart(previous, token)
            ):
                last_token, emitted = token, 1 - delta
            if self._can_grow[child]:
                active.append((child, previous, delta))
        updated = [
            (node, previous, delta + emitted) for node, previous, delta in active
        ]
        return [*updated, (_TRIE_ROOT, last_token, 0)], emitted

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge crosses the boundary between two adjacent tokens.

        Undoes their merges in reverse order, checking at each step whether the pair at the
        boundary would have merged earlier. Ties in rank go to the leftmost merge.
        """
        parts, merged = self._parts, self._merged
        rank_limit = len(parts)
        while merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, parts[left][1]
            else:
                rank_limit, right = right + 1, parts[right][0]
        return False

    def _compile(self, key: int) -> int:
        """Get or compile a (state, byte) transition, allocating 16-entry table pages on demand."""
        page = self._pages.item(key >> 4)
        if page == 0:
            page = self._pages[key >> 4] = self._last_page = self._last_page + 16
            _ensure_capacity(self._moves, page + 16)
        transition = self._moves.item(page + (key & 15))
        if transition == 0:
            candidates, emitted = self._step(
                marshal.loads(self._states[key >> 8]), key & 255
            )
            transition = self._number(candidates) << _COUNT_BITS | emitted + _COUNT_BIAS
            self._moves[page + (key & 15)] = transition
        return transition

    def _number(self, candidates: list[Opening]) -> int:
        # Marshal version 2 has no back-references, so equal states serialize to identical bytes.
        serialized = marshal.dumps(candidates, 2)
        state_id = self._numbers.setdefault(serialized, len(self._states))
        if state_id == len(self._states):
            self._states.append(serialized)
            _ensure_capacity(self._pages, 16 * len(self._states))
        return state_id

    def _clear(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._pages, self._moves = np.zeros(16, np.int32), np.zeros(16, np.int32)
        self._last_page = 0
        self._number([(_TRIE_ROOT, _NO_TOKEN, 0)])


def _ensure_capacity(table: np.ndarray, size: int) -> None:
    if len(table) < size:
        table.resize(size + size // 4, refcheck=False)
