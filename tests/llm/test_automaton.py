"""Test the pattern-matching automaton against a brute-force search."""

import random

import numpy as np
import pytest

from wattwake.llm.arrays import lengths_to_offsets
from wattwake.llm.automaton import UNKNOWN_SYMBOL, build_automaton


@pytest.mark.parametrize("alphabet, longest", [(1, 5), (2, 10), (5, 3), (1, 150)])
def test_finds_all_overlapping_and_nested_matches(alphabet, longest):
    rng = random.Random(26)
    for n_patterns in range(25):
        patterns = [
            rng.choices(range(alphabet), k=rng.randint(1, longest))
            for _ in range(n_patterns)
        ]
        length = rng.choice([0, 1, 63, 64, 65, 500])
        text = [
            UNKNOWN_SYMBOL if rng.random() < 0.005 else rng.randrange(alphabet)
            for _ in range(length)
        ]
        symbols = np.array(
            [symbol for pattern in patterns for symbol in pattern], np.int32
        )
        automaton, final_states = build_automaton(
            symbols, lengths_to_offsets(np.array(list(map(len, patterns)), np.int64))
        )

        ends, states = automaton.scan(np.array(text, np.int32))
        expected = {
            (end, state, len(pattern))
            for pattern, state in zip(patterns, final_states, strict=True)
            for end in range(len(pattern), length + 1)
            if text[end - len(pattern) : end] == pattern
        }
        assert sorted(
            zip(ends, states, automaton.lengths(states), strict=True)
        ) == sorted(expected)
        assert list(ends) == sorted(ends)


def test_memory_per_window_is_bounded_for_large_benchmark():
    words = np.random.default_rng(27).integers(50_000, size=200_000, dtype=np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(words, 10)
    automaton, final_states = build_automaton(
        windows.ravel(), np.arange(len(windows) + 1) * 10
    )
    assert sum(table.nbytes for table in automaton) <= 160 * len(windows)
    assert np.array_equal(automaton.scan(words)[1], final_states)
