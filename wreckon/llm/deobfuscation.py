"""Deobfuscation of leetspeak, letter spacing and repetition using a noisy-channel model.

Each input character has a few candidates, each with a cost: keep it, replace it with a letter it
resembles, or delete it. The candidates form a lattice, and Viterbi decoding finds the path with the
lowest combined channel and :class:`CharacterModel` cost. Decoding is vectorized across each batch.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wreckon.llm import arrays
from wreckon.llm.character_model import DIGIT, GAP, CharacterModel, symbol_table
from wreckon.llm.frames import append_computed_columns

# Common substitutes for letters: digits, symbols, a masking asterisk and Cyrillic homoglyphs.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
}

# Channel model costs for each type of candidate, in nats.
_SUBSTITUTION_COST = 1.0
_WORD_EDGE_SYMBOL_COST = 5.0
_DROP_SEPARATOR_COST = 0.0
_DROP_PUNCTUATION_COST = 6.0
_DROP_DOUBLE_LETTER_COST = 5.0
_DROP_ELONGATION_COST = 0.0
_KEEP_UNUSUAL_CHAR_COST = 1.5

DELETION_SENTINEL = 0x110000
_MAX_CANDIDATES = 2 + max(map(len, HOMOGLYPHS.values()))
_MIN_SPELLED_OUT_LENGTH = 3

# Longer words are decoded in segments of this many characters, to bound the steps per batch.
_SEGMENT_LENGTH = 64
_CHARACTERS_PER_BATCH = 200_000


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Append ``restored``: the words of ``text``, lowercased, decoded and joined by single spaces.

    Null or empty text gives an empty string. An existing ``restored`` column is replaced.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def kernel(texts: pa.Array) -> list[pa.Array]:
        units, offsets = split_units(texts)
        return [
            pc.binary_join(arrays.as_lists(decode(units, model_bc.value), offsets), " ")
        ]

    return append_computed_columns(docs, kernel, "restored string")


def split_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently decodable units, returning the units and per-text offsets.

    A unit is a word, or a run of three or more single characters separated by spaces.
    """
    word_lists = pc.utf8_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    text_ids = pc.list_parent_indices(word_lists).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    if not (non_empty := lengths > 0).all():
        words = words.filter(non_empty)
        text_ids = text_ids[non_empty]
        lengths = lengths[non_empty]
    is_run_start = arrays.mark_run_starts(text_ids, lengths == 1)
    run_ids = np.cumsum(is_run_start) - 1
    starts = np.flatnonzero(
        is_run_start
        | (lengths > 1)
        | (np.bincount(run_ids)[run_ids] < _MIN_SPELLED_OUT_LENGTH)
    )
    if len(starts) < len(words):
        words = pc.binary_join(
            arrays.as_lists(words, np.append(starts, len(words))), " "
        )
    return words, np.searchsorted(text_ids[starts], np.arange(len(texts) + 1))


def decode(units: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely lowercase decoding of each unit."""
    chunks = arrays.chunk_by_size(arrays.get_sizes(units), _CHARACTERS_PER_BATCH)
    decoded = [_decode_batch(pc.utf8_lower(units[chunk]), model) for chunk in chunks]
    return pa.chunked_array(decoded, pa.string()).combine_chunks()


def _decode_batch(units: pa.Array, model: CharacterModel) -> pa.Array:
    code_points, offsets = arrays.to_code_points(units)
    unit_ids, positions = arrays.expand_runs(np.diff(offsets))
    candidates, costs = build_lattice(code_points, unit_ids)
    starts = np.flatnonzero(positions % _SEGMENT_LENGTH == 0)
    lengths = np.diff(starts, append=len(code_points))
    is_ambiguous = np.logical_or.reduceat(
        np.isfinite(costs[:, 1:3]).any(axis=1), starts
    )
    decoded = _viterbi_decode(
        candidates, costs, starts[is_ambiguous], lengths[is_ambiguous], model
    )
    keep_mask = decoded != DELETION_SENTINEL
    return arrays.from_code_points(
        decoded[keep_mask], arrays.sizes_to_offsets(keep_mask)[offsets]
    )


@cache
def _build_homoglyph_table() -> np.ndarray:
    """Build a table of candidate letters indexed by code point. The last row has no candidates."""
    table = np.zeros((ord(max(HOMOGLYPHS)) + 2, _MAX_CANDIDATES - 2), np.uint32)
    for glyph, letters in HOMOGLYPHS.items():
        table[ord(glyph), : len(letters)] = [*map(ord, letters)]
    return table


def build_lattice(
    code_points: np.ndarray, unit_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidates (keep, delete, substitutions) and their costs.

    ``unit_ids`` holds the unit index of each character. An infinite cost excludes a candidate.
    """
    symbols = symbol_table().take(code_points)
    is_gap = symbols == GAP
    is_letter = symbols > DIGIT
    has_latin = np.bincount(unit_ids, is_letter & (code_points < 128))[unit_ids] > 0
    alnum_cumsum = np.cumsum(~is_gap)
    alnum_offsets = arrays.sizes_to_offsets(
        np.bincount(unit_ids, ~is_gap).astype(np.int64)
    )
    in_word = ~is_gap | (alnum_offsets[unit_ids] < alnum_cumsum) & (
        alnum_cumsum < alnum_offsets[unit_ids + 1]
    )

    is_run_start = arrays.mark_run_starts(unit_ids, code_points)
    run_lengths = np.bincount(run_ids := np.cumsum(is_run_start))[run_ids]
    num_gaps = np.bincount(unit_ids, is_gap & in_word & arrays.mark_run_starts(is_gap))[
        unit_ids
    ]
    is_spelled_out = (num_gaps >= _MIN_SPELLED_OUT_LENGTH - 1) & (
        2 * num_gaps >= np.diff(alnum_offsets)[unit_ids]
    )
    is_separator = is_gap & in_word & (np.bincount(unit_ids, is_letter)[unit_ids] > 0)
    is_repeat = is_letter & ~is_run_start

    substitutions = _build_homoglyph_table().take(code_points, axis=0, mode="clip")
    costs = np.full((len(code_points), _MAX_CANDIDATES), np.inf, np.float32)
    costs[is_separator, 1] = _DROP_PUNCTUATION_COST
    costs[is_separator & is_spelled_out, 1] = _DROP_SEPARATOR_COST
    costs[is_repeat, 1] = np.where(
        run_lengths[is_repeat] > 2, _DROP_ELONGATION_COST, _DROP_DOUBLE_LETTER_COST
    )
    is_homoglyph = has_latin & (substitutions[:, 0] > 0)
    penalties = np.where(
        in_word[is_homoglyph], _SUBSTITUTION_COST, _WORD_EDGE_SYMBOL_COST
    )
    costs[is_homoglyph, 2:] = np.where(
        substitutions[is_homoglyph] > 0, penalties[:, None], np.inf
    )
    is_unusual = (
        is_homoglyph & in_word
        | is_separator & is_spelled_out
        | is_repeat & (run_lengths > 2)
    )
    costs[:, 0] = is_unusual * _KEEP_UNUSUAL_CHAR_COST
    return (
        np.column_stack(
            [code_points, np.full_like(code_points, DELETION_SENTINEL), substitutions]
        ),
        costs,
    )


def _viterbi_decode(
    candidates: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Select each character's best candidate; characters outside the segments are unchanged."""
    segment = np.arange(len(starts))
    context = np.zeros(len(starts), np.int64)
    path_cost = np.zeros(len(starts), np.float32)
    backpointers = []
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths[segment] > step)
        active_idx, choice = np.nonzero(
            np.isfinite(costs[starts[segment[active]] + step])
        )
        parent = active[active_idx]
        segment = segment[parent]
        context = context[parent]
        pos = starts[segment] + step
        chars = candidates[pos, choice]
        path_cost = path_cost[parent] + costs[pos, choice]

        emits = chars != DELETION_SENTINEL
        is_final = lengths[segment] == step + 1
        for mask, symbols in (
            (emits, symbol_table().take(chars[emits])),
            (is_final, GAP),
        ):
            context[mask], transition_cost = model.step(context[mask], symbols)
            path_cost[mask] += transition_cost

        order = np.lexsort((path_cost, segment << 32 | context))
        best = order[arrays.mark_run_starts(segment[order], context[order])]
        segment = segment[best]
        context = context[best]
        path_cost = path_cost[best]
        backpointers.append((parent[best], pos[best], chars[best], is_final[best]))

    decoded = candidates[:, 0].copy()
    best_paths = np.empty(0, np.int64)
    for parent, pos, chars, is_final in reversed(backpointers):
        best_paths = np.append(best_paths, np.flatnonzero(is_final))
        decoded[pos[best_paths]] = chars[best_paths]
        best_paths = parent[best_paths]
    return decoded
