"""An Aho-Corasick automaton (1975) over integer symbols, stored in flat arrays at 16 bytes per state.

Using words as symbols takes one state per pattern word instead of one per byte, so the n-grams of entire
benchmarks fit in a single automaton per task.
"""

from typing import NamedTuple

import numpy as np

ROOT_STATE = 0
# Sentinel for symbols that do not occur in any pattern.
UNKNOWN_SYMBOL = -1
_LANE_SYMBOLS = 64


class Automaton(NamedTuple):
    """An Aho-Corasick automaton whose states are pattern prefixes, numbered in breadth-first order."""

    edges: (
        np.ndarray
    )  # incoming edge of each state, packed as `parent << 32 | symbol`; sorted ascending
    failure: np.ndarray  # failure link: the state of the longest proper suffix
    accepting: (
        np.ndarray
    )  # the state of the longest suffix that is a pattern, or `ROOT_STATE`
    level_starts: np.ndarray  # the first state at each depth, starting at depth 1

    def lengths(self, states: np.ndarray) -> np.ndarray:
        """Return the prefix length (trie depth) of each state."""
        return np.searchsorted(self.level_starts, states, "right")

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair, following failure links until an edge matches."""
        next_states = np.full(len(states), ROOT_STATE, np.int32)
        pending = np.flatnonzero(symbols != UNKNOWN_SYMBOL)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | symbols[pending]
            child = np.searchsorted(self.edges, edge_keys, "right") - 1
            found = self.edges[child] == edge_keys
            next_states[pending[found]] = child[found]
            needs_fallback = ~found & (states != ROOT_STATE)
            pending = pending[needs_fallback]
            states = self.failure[states[needs_fallback]]
        return next_states

    def scan(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end offset and pattern state of every match, sorted by end offset."""
        matches = [
            np.stack(
                [np.arange(1, len(symbols) + 1), self.accepting[self._visited(symbols)]]
            )
        ]
        while matches[-1].size:
            ends, states = matches[-1] = matches[-1][:, matches[-1][1] != ROOT_STATE]
            matches.append(np.stack([ends, self.accepting[self.failure[states]]]))
        ends, states = np.hstack(matches)
        order = np.argsort(ends, kind="stable")
        return ends[order], states[order]

    def _visited(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        A state depends on at most the last k symbols, where k is the maximum pattern length. The input is
        therefore split into lanes that overlap by k symbols, and each vectorized step advances all lanes.
        """
        overlap = len(self.level_starts)
        num_lanes = -(-len(symbols) // _LANE_SYMBOLS)
        padded = np.pad(
            symbols, (overlap, _LANE_SYMBOLS), constant_values=UNKNOWN_SYMBOL
        )
        states = [np.full(num_lanes, ROOT_STATE, np.int32)]
        for offset in range(overlap + _LANE_SYMBOLS):
            states.append(
                self.step(states[-1], padded[offset::_LANE_SYMBOLS][:num_lanes])
            )
        return np.stack(states[-_LANE_SYMBOLS:], axis=1).ravel()[: len(symbols)]


def build_automaton(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[Automaton, np.ndarray]:
    """Build an automaton from patterns delimited by n + 1 offsets, and return it with each pattern's final state."""
    pattern_lengths = np.diff(offsets)
    final_states = np.full(len(pattern_lengths), ROOT_STATE, np.int64)
    levels = [np.array([-1], np.int64)]
    level_offsets = [1]
    for depth in range(pattern_lengths.max(initial=0)):
        active = np.flatnonzero(pattern_lengths > depth)
        level, inverse = np.unique(
            final_states[active] << 32 | symbols[offsets[active] + depth],
            return_inverse=True,
        )
        final_states[active] = level_offsets[-1] + inverse
        levels.append(level)
        level_offsets.append(level_offsets[-1] + len(level))

    failure, accepting = (
        np.full(level_offsets[-1], ROOT_STATE, np.int32) for _ in range(2)
    )
    automaton = Automaton(
        np.concatenate(levels),
        failure,
        accepting,
        np.array(level_offsets[:-1], np.int64),
    )
    accepting[final_states] = final_states
    # Each state's failure link is derived from its parent's. States at depth 1 link to the root.
    for level_slice in map(slice, level_offsets[1:], level_offsets[2:]):
        parents, last_symbols = np.divmod(automaton.edges[level_slice], 1 << 32)
        failure[level_slice] = automaton.step(failure[parents], last_symbols)
        accepting[level_slice] = np.where(
            accepting[level_slice] == ROOT_STATE,
            accepting[failure[level_slice]],
            accepting[level_slice],
        )
    return automaton, final_states
