r"""Regex-free pretokenization for byte-level BPE.

The pretokens are equivalent to the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class, and each class is a transition function of a small state
machine. Function composition is associative, so the state after each character is computed by a
prefix scan that doubles its stride at each step and is vectorized over all characters in a batch.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wreckon.llm import arrays

# Character classes. The last four require lookahead: the last whitespace character before other
# text (U+0020 or any other), and an apostrophe before a one- or two-letter contraction suffix.
OTHER, LETTER, NUMBER, WHITE, LAST_SPACE, LAST_WHITE, SHORT_QUOTE, LONG_QUOTE = (
    CLASSES
) = range(8)

# States: the type of the current pretoken, or the number of contraction letters remaining.
CLOSED, OTHERS, LETTERS, NUMBERS, WHITES, LEADING_SPACE, ONE_DUE, TWO_DUE = STATES = (
    range(8)
)

# Unicode's White_Space property.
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
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pretokens of all texts as byte slices, and each text's offset into them."""
    code_points, offsets = arrays.to_code_points(texts)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True
    is_pretoken_start = _find_pretoken_starts(
        _classify(code_points, is_text_boundary), is_text_boundary[:-1]
    )
    boundaries = np.flatnonzero(np.append(is_pretoken_start, True))
    data, _ = arrays.flatten_bytes(texts)
    pretokens = arrays.split_bytes(data, arrays.character_offsets(data)[boundaries])
    return pretokens, np.searchsorted(boundaries, offsets)


def _next_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a ``char_class`` character, and whether it starts a pretoken."""
    if char_class == LETTER and state in (ONE_DUE, TWO_DUE):
        return CLOSED if state == ONE_DUE else ONE_DUE, False
    if char_class in (LAST_SPACE, LAST_WHITE):
        return LEADING_SPACE if char_class == LAST_SPACE else CLOSED, True
    if char_class in (SHORT_QUOTE, LONG_QUOTE) and state not in (OTHERS, LEADING_SPACE):
        return ONE_DUE if char_class == SHORT_QUOTE else TWO_DUE, True
    run_state = {LETTER: LETTERS, NUMBER: NUMBERS, WHITE: WHITES}.get(
        char_class, OTHERS
    )
    return run_state, state not in (run_state, LEADING_SPACE)


class _Transitions:
    """Lookup tables of all reachable transition functions, indexed with the class ones first."""

    def __init__(self):
        steps = np.array(
            [
                [_next_state(state, char_class) for state in STATES]
                for char_class in CLASSES
            ],
            np.uint8,
        )
        functions = [tuple(row) for row in steps[:, :, 0].tolist()] + [
            (CLOSED,) * len(STATES)
        ]
        self.reset = len(CLASSES)
        for function in functions:
            reachable = {
                _compose_transitions(function, generator)
                for generator in functions[: self.reset + 1]
            }
            functions += sorted(reachable.difference(functions))
        composed = [
            [functions.index(_compose_transitions(f, g)) for g in functions]
            for f in functions
        ]
        self.composed = np.array(composed, np.uint8)
        self.is_constant = np.array([len(set(function)) == 1 for function in functions])
        self.outcome = np.array([function[CLOSED] for function in functions], np.uint8)
        self.opens = steps[:, :, 1].astype(bool)


_transitions = cache(_Transitions)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


@cache
def _build_char_class_table() -> np.ndarray:
    characters = arrays.all_characters()
    table = np.full(len(characters), OTHER, np.uint8)
    table[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    table[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    table[_WHITE_SPACE] = WHITE
    return table


def _classify(code_points: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
    classes = _build_char_class_table().take(code_points)
    is_whitespace = classes == WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), LAST_SPACE, LAST_WHITE
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
    return classes


def _find_pretoken_starts(classes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a pretoken.

    The scan stops once every prefix is a constant function, as earlier characters cannot affect it.
    """
    table = _transitions()
    prefix = classes.copy()
    prefix[is_text_start] = table.composed[table.reset, classes[is_text_start]]
    stride = 1
    while not table.is_constant.take(prefix).all():
        prefix[stride:] = _lookup_cells(
            table.composed, prefix[:-stride], prefix[stride:]
        )
        stride *= 2
    prev_states = np.roll(table.outcome.take(prefix), 1)
    prev_states[is_text_start] = CLOSED
    return _lookup_cells(table.opens, classes, prev_states)


def _lookup_cells(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)
