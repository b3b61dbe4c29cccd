"""Run a transducer over the chunks of a long input in parallel.

A chunk's state map gives the exit state and emitted token count for each possible entry state.
Map composition is associative, so a parallel prefix scan yields the exact state and count after
every chunk (Ladner and Fischer, "Parallel Prefix Computation", 1980).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablemend.llm.arrays import binary_column, distinct_values
from tablemend.llm.tokens.transducer import START, CountingTransducer

# Scan batch size. Bounds the number of states one scan can add to the transition table.
_CHUNKS_PER_SCAN = 4096

# Number of preceding symbols used for the initial guess of a chunk's entry state.
_LOOK_BACK = 32


class StateMaps(NamedTuple):
    """Exit states and token counts, with one row per chunk and one column per entry state.

    ``exits`` stores each exit state as a column index into the next row.
    """

    exits: np.ndarray
    counts: np.ndarray


def cumulative_token_counts(
    transducer: CountingTransducer, chunks: np.ndarray
) -> np.ndarray:
    """Return the running token count before each chunk of a single input and after the last."""
    totals = np.zeros(len(chunks) + 1, np.int64)
    state = START
    for start in range(0, len(chunks), _CHUNKS_PER_SCAN):
        batch = chunks[start : start + _CHUNKS_PER_SCAN]
        maps, final_states = _build_state_maps(
            transducer, batch, transducer.trim(state)
        )
        prefixes = prefix_scan(maps)
        totals[start + 1 :][: len(batch)] = totals[start] + prefixes.counts[:, 0]
        state = final_states[prefixes.exits[-1, 0]]
    return totals


def prefix_scan(maps: StateMaps) -> StateMaps:
    """Compose each chunk's map with all preceding maps using an inclusive prefix scan."""
    exits = maps.exits.copy()
    counts = maps.counts.copy()
    stride = 1
    while stride < len(exits):
        entries = exits[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entries, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], entries, axis=1)
        stride *= 2
    return StateMaps(exits, counts)


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, start_state: int
) -> tuple[StateMaps, np.ndarray]:
    """Return the chunks' state maps and the states indexed by the last map's exits.

    Each map is extended until it covers every exit state of the previous map. Most chunks reach
    the same exit state regardless of entry state. Periodic runs do not, but identical chunks
    share a map, so a run needs only one pass per phase.
    """
    contents = binary_column(
        chunks.ravel(), np.arange(len(chunks) + 1) * chunks.shape[1]
    )
    content_ids = distinct_values(contents)[1].astype(np.int64)
    unique_chunks = chunks[np.unique(content_ids, return_index=True)[1]]
    chunk_keys = content_ids[:, None] << 32
    state_mask = (1 << 32) - 1

    end_states = transducer.run(np.full(len(chunks), START), chunks[:, -_LOOK_BACK:])[
        0
    ][:, None]
    transitions = np.empty((3, 0), np.int64)
    while True:
        keys = chunk_keys | np.vstack(
            [np.full_like(end_states[:1], start_state), end_states[:-1]]
        )
        new_keys = np.setdiff1d(keys, transitions[0])
        if len(new_keys) == 0:
            break
        states, emitted = transducer.run(
            new_keys & state_mask, unique_chunks[new_keys >> 32]
        )
        transitions = np.hstack(
            [transitions, [new_keys, new_keys & ~state_mask | states, emitted]]
        )
        entry_keys, exit_keys, counts = transitions[:, np.argsort(transitions[0])]
        unique_exits = np.unique(exit_keys)
        starts, stops = np.searchsorted(
            unique_exits, [chunk_keys, chunk_keys | state_mask]
        )
        columns = np.arange((stops - starts).max())
        end_states = unique_exits[np.minimum(starts + columns, stops - 1)] & state_mask

    indices = np.searchsorted(entry_keys, keys)
    exits = np.searchsorted(unique_exits, exit_keys[indices]) - starts
    return StateMaps(exits, counts[indices]), end_states[-1]
