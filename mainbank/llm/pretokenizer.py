r"""Vectorized, regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are the same as the matches of this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps code points to character classes, and the pattern's lookahead is encoded in those classes by shifting
arrays. This reduces the pattern to a small finite-state machine. Its transitions are state-to-state functions, and
function composition is associative, so a single parallel prefix scan computes the state after every code point.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mainbank.llm.blocks import ByteRanges, TextBlock

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SHORT_CONTRACTIONS = ("s", "t", "m", "d")
_LONG_CONTRACTIONS = ("re", "ve", "ll")

# Character classes. The last four need lookahead: the final whitespace character before other text (a plain space or
# any other whitespace), and an apostrophe followed by a one- or two-letter contraction suffix.
(
    _OTHER,
    _LETTER,
    _NUMBER,
    _BLANK,
    _LAST_SPACE,
    _LAST_BLANK,
    _APOSTROPHE_1,
    _APOSTROPHE_2,
) = _CLASSES = range(8)
# States: between pieces, in a run of one class, after a leading space, and with one or two contraction letters left.
(
    _BETWEEN,
    _IN_OTHERS,
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_BLANKS,
    _AFTER_SPACE,
    _ONE_TO_GO,
    _TWO_TO_GO,
) = _STATES = range(8)

_NEXT_STATE_BY_CLASS = {
    _OTHER: _IN_OTHERS,
    _LETTER: _IN_LETTERS,
    _NUMBER: _IN_NUMBERS,
    _BLANK: _IN_BLANKS,
    _LAST_SPACE: _AFTER_SPACE,
    _LAST_BLANK: _BETWEEN,
    _APOSTROPHE_1: _ONE_TO_GO,
    _APOSTROPHE_2: _TWO_TO_GO,
}


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of class ``char_class``, and whether that code point starts a piece."""
    if state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO), False
    run_state = (
        _IN_OTHERS
        if char_class in (_APOSTROPHE_1, _APOSTROPHE_2)
        else _NEXT_STATE_BY_CLASS[char_class]
    )
    if char_class not in (_LAST_SPACE, _LAST_BLANK) and state in (
        run_state,
        _AFTER_SPACE,
    ):
        return run_state, False
    return _NEXT_STATE_BY_CLASS[char_class], True


@dataclass(frozen=True)
class Pretokenizer:
    """Lookup tables for the prefix scan. Transition functions have integer ids, so composing two is a single lookup."""

    classes: np.ndarray
    function_of_class: np.ndarray
    function_at_text_start: np.ndarray
    composition: np.ndarray
    final_state: np.ndarray
    starts_piece: np.ndarray

    @classmethod
    def build(cls) -> Pretokenizer:
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        resets = [(transition[_BETWEEN],) * len(_STATES) for transition in transitions]
        functions = list(dict.fromkeys(transitions + resets))
        for function in functions:
            functions.extend(
                {_compose(function, transition) for transition in transitions}
                - set(functions)
            )
        function_ids = {function: i for i, function in enumerate(functions)}
        return cls(
            classes=_build_class_table(),
            function_of_class=np.array(
                [function_ids[transition] for transition in transitions], np.uint16
            ),
            function_at_text_start=np.array(
                [function_ids[reset] for reset in resets], np.uint16
            ),
            composition=np.array(
                [[function_ids[_compose(f, g)] for g in functions] for f in functions],
                np.uint16,
            ),
            final_state=np.array(
                [function[_BETWEEN] for function in functions], np.uint8
            ),
            starts_piece=np.array(
                [
                    [_transition(state, char_class)[1] for char_class in _CLASSES]
                    for state in _STATES
                ]
            ),
        )

    def pieces(self, block: TextBlock) -> ByteRanges:
        """Split each text into contiguous pieces. Texts must be valid UTF-8."""
        code_points = np.frombuffer(
            block.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_offsets = np.flatnonzero(block.data & 0xC0 != 0x80)
        is_text_start = np.zeros(len(code_points) + 2, bool)
        is_text_start[np.searchsorted(byte_offsets, block.bounds)] = True
        text_offsets = np.flatnonzero(is_text_start[:-2])

        classes = _with_lookahead(
            self.classes.take(code_points), code_points, is_text_start
        )
        function_ids = self.function_of_class.take(classes)
        function_ids[text_offsets] = self.function_at_text_start[classes[text_offsets]]
        prev_states = np.roll(self.final_state.take(self._scan(function_ids)), 1)
        prev_states[text_offsets] = _BETWEEN

        starts = byte_offsets[_lookup(self.starts_piece, prev_states, classes)]
        return ByteRanges(
            block.data,
            starts,
            np.append(starts, len(block.data))[1:],
            np.searchsorted(starts, block.bounds),
        )

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in even indices."""
        if len(function_ids) < 2:
            return function_ids
        prefixes = function_ids.copy()
        prefixes[1::2] = self._scan(
            _lookup(self.composition, function_ids[:-1:2], function_ids[1::2])
        )
        prefixes[2::2] = _lookup(self.composition, prefixes[1:-1:2], function_ids[2::2])
        return prefixes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _lookup(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.int32) * table.shape[1] + columns)


def _build_class_table() -> np.ndarray:
    """Map every code point to its class. Uses Arrow's Unicode data because Python's lags behind that of tokenizers."""
    code_points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    characters = pa.array(list(code_points.astype("<u4").tobytes().decode("utf-32-le")))
    table = np.full(0x110000, _OTHER, np.uint8)
    table[code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
        _LETTER
    )
    table[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = _NUMBER
    table[_WHITE_SPACE] = _BLANK
    return table


def _with_lookahead(
    classes: np.ndarray, code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Reclassify whitespace and apostrophes based on the characters that follow them in the same text."""
    is_blank = classes == _BLANK
    last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1:-2])
    classes[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "), _LAST_SPACE, _LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    lookahead = [
        code_points.take(apostrophes + offset, mode="clip")
        * ~is_text_start[apostrophes + offset]
        for offset in (1, 2)
    ]
    for char_class, suffixes in (
        (_APOSTROPHE_1, _SHORT_CONTRACTIONS),
        (_APOSTROPHE_2, _LONG_CONTRACTIONS),
    ):
        for suffix in suffixes:
            classes[
                apostrophes[
                    np.all(
                        [
                            actual == ord(letter)
                            for actual, letter in zip(lookahead, suffix)
                        ],
                        axis=0,
                    )
                ]
            ] = char_class
    return classes
