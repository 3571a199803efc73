r"""Split texts into pre-tokens, which byte-level BPE encodes independently, without a regular expression.

The pre-tokens are the matches of the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With the required lookahead encoded in the character classes, the pattern reduces to an eight-state DFA in
which each character is a state transition function. Function composition is associative, so the state after
every character can be computed with a vectorized parallel prefix scan (Blelloch 1990).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattwake.llm import arrays

# Contraction suffixes that the pattern matches after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats these separators as whitespace, but Unicode's White_Space property, used by the pattern, does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)

# Character classes. Whitespace directly before a non-whitespace character is LEADING_BLANK if it is U+0020, and
# LONE_SPACE otherwise. An apostrophe before a one- or two-letter contraction suffix is APOSTROPHE_1 or APOSTROPHE_2.
_CHAR_CLASSES = (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    LEADING_BLANK,
    LONE_SPACE,
    APOSTROPHE_1,
    APOSTROPHE_2,
) = range(8)
# DFA states. The first four continue a run of the corresponding character class.
_STATES = (
    IN_LETTERS,
    IN_NUMBER,
    IN_OTHER,
    IN_SPACE,
    AFTER_BLANK,
    BETWEEN,
    ONE_TO_GO,
    TWO_TO_GO,
) = range(8)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new pre-token."""
    if char_class == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (LEADING_BLANK, LONE_SPACE):
        return (AFTER_BLANK if char_class == LEADING_BLANK else BETWEEN), True
    if char_class in (APOSTROPHE_1, APOSTROPHE_2):
        if state in (IN_OTHER, AFTER_BLANK):
            return IN_OTHER, False
        return (ONE_TO_GO if char_class == APOSTROPHE_1 else TWO_TO_GO), True
    run_state = {
        LETTER: IN_LETTERS,
        NUMBER: IN_NUMBER,
        OTHER: IN_OTHER,
        SPACE: IN_SPACE,
    }[char_class]
    return run_state, state not in (run_state, AFTER_BLANK)


@dataclass(frozen=True)
class Pretokenizer:
    """Table-driven DFA for pre-tokenization. Transition functions are identified by integer ids."""

    class_of: np.ndarray  # code point -> character class without lookahead
    function_of: np.ndarray  # character class -> transition function
    constant: np.ndarray  # state -> constant function returning that state
    composed: np.ndarray  # (first function, second function) -> their composition
    applied: np.ndarray  # (function, state) -> next state
    begins: np.ndarray  # (state, character class) -> whether a pre-token starts

    @classmethod
    def build(cls) -> "Pretokenizer":
        """Classify all Unicode code points and compute the closure of the transition functions under composition."""
        characters = arrays.all_characters()
        checks = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
        class_of = np.select(
            [np.asarray(check(characters)) for check in checks],
            [LETTER, NUMBER, SPACE],
            OTHER,
        )
        class_of[_INFORMATION_SEPARATORS] = OTHER

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        steps = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CHAR_CLASSES
        ]
        constants = [(state,) * len(_STATES) for state in _STATES]
        functions = {*steps, *constants}
        while (
            new_functions := {
                compose(function, step) for function in functions for step in steps
            }
            - functions
        ):
            functions |= new_functions
        fn_ids = {function: index for index, function in enumerate(sorted(functions))}
        return cls(
            class_of=class_of.astype(np.uint8),
            function_of=np.array([fn_ids[step] for step in steps], np.uint8),
            constant=np.array([fn_ids[function] for function in constants], np.uint8),
            composed=np.array(
                [
                    [fn_ids[compose(first, second)] for second in fn_ids]
                    for first in fn_ids
                ],
                np.uint8,
            ),
            applied=np.array(list(fn_ids), np.uint8),
            begins=np.array(
                [
                    [_transition(state, char_class)[1] for char_class in _CHAR_CLASSES]
                    for state in _STATES
                ]
            ),
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as byte strings, and the n + 1 offsets that delimit each text's pre-tokens."""
        code_points, offsets = arrays.code_points(texts)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        classes = self._classify(code_points, offsets)

        functions = self.function_of[classes]
        # Reset the state at the start of each text so that a single scan covers the whole batch.
        functions[text_starts] = self.constant[
            self.applied[functions[text_starts], BETWEEN]
        ]
        prev_states = np.roll(self.applied[:, BETWEEN][self._scan(functions)], 1)
        prev_states[text_starts] = BETWEEN
        bounds = np.append(
            np.flatnonzero(_table_lookup(self.begins, prev_states, classes)),
            len(code_points),
        )

        data, _ = arrays.utf8_bytes(texts)
        return arrays.to_binary_array(
            data, arrays.character_offsets(data)[bounds]
        ), np.searchsorted(bounds, offsets)

    def _classify(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the class of each character. Lookahead never crosses a text boundary."""
        classes = self.class_of[code_points]
        is_non_space = np.append(classes != SPACE, False)
        is_non_space[offsets] = False
        leading_spaces = np.flatnonzero((classes == SPACE) & is_non_space[1:])
        classes[leading_spaces] = np.where(
            code_points[leading_spaces] == arrays.SPACE, LEADING_BLANK, LONE_SPACE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
        )
        for suffix in CONTRACTIONS:
            candidates = apostrophes[remaining_chars >= len(suffix)]
            for distance, letter in enumerate(suffix, 1):
                candidates = candidates[
                    code_points[candidates + distance] == ord(letter)
                ]
            classes[candidates] = APOSTROPHE_1 if len(suffix) == 1 else APOSTROPHE_2
        return classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan under composition, with O(n) work in O(log n) vectorized steps."""
        if len(functions) < 2:
            return functions
        scanned = functions.copy()
        scanned[1::2] = self._scan(
            _table_lookup(self.composed, functions[:-1:2], functions[1::2])
        )
        scanned[2::2] = _table_lookup(self.composed, scanned[1:-1:2], functions[2::2])
        return scanned


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)
