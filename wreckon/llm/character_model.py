"""A character-level language model using interpolated 4-grams over a reduced alphabet."""

from dataclasses import dataclass
from functools import cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wreckon.llm import arrays
from wreckon.llm.frames import TEXT, sum_batch_counts

# The alphabet: GAP for any run of whitespace and punctuation, one symbol for all digits, a-z,
# and twelve hash buckets for all other letters. This fixes the model size at 10 MB.
GAP = 0
DIGIT = 1
_FIRST_LETTER = 2
_FIRST_SHARED = 28
SYMBOLS = 40
NGRAM_ORDER = 4
NUM_CONTEXTS = SYMBOLS ** (NGRAM_ORDER - 1)


@cache
def symbol_table() -> np.ndarray:
    """Build a case-insensitive lookup table from code point to symbol."""
    lowered = pc.utf8_lower(arrays.all_characters())
    code_points, _ = arrays.to_code_points(lowered)
    table = np.where(np.asarray(pc.utf8_is_digit(lowered)), DIGIT, GAP).astype(np.uint8)
    is_letter = np.asarray(pc.utf8_is_alpha(lowered))
    table[is_letter] = _FIRST_SHARED + code_points[is_letter] % (
        SYMBOLS - _FIRST_SHARED
    )
    for symbol, letter in enumerate(ascii_lowercase, _FIRST_LETTER):
        table[code_points == ord(letter)] = symbol
    return table


@dataclass(frozen=True)
class CharacterModel:
    """``costs[context, symbol]`` is the negative log-probability of a symbol within a word.

    A context encodes the word's last three symbols as an integer in base ``SYMBOLS``. It is 0 at
    the start of a word, where an additional ``GAP`` has zero cost.
    """

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "CharacterModel":
        """Fit the model on all documents. An empty corpus gives a uniform distribution."""
        counts = sum_batch_counts(
            docs.selectExpr(TEXT), _count_ngrams, NUM_CONTEXTS * SYMBOLS
        )
        return cls.from_counts(counts)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from 4-gram counts using interpolated Witten-Bell smoothing."""
        probs = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
        for order in range(1, NGRAM_ORDER + 1):
            freqs = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0, dtype=np.float32)
            num_distinct = (
                (freqs > 0).sum(axis=-1, keepdims=True, dtype=np.float32).clip(min=1)
            )
            probs = (freqs + num_distinct * probs) / (
                freqs.sum(-1, keepdims=True) + num_distinct
            )
        costs = -np.log(probs.clip(min=1e-30)).reshape(NUM_CONTEXTS, SYMBOLS)
        costs[0, GAP] = 0
        return cls(costs)

    def step(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each context by one symbol, returning the new contexts and transition costs."""
        ngrams = contexts * SYMBOLS + symbols
        return np.where(symbols == GAP, 0, ngrams % NUM_CONTEXTS), self.costs.take(
            ngrams
        )


def _count_ngrams(batch: pa.Array) -> np.ndarray:
    """Count n-grams once per distinct word in each slice, weighted by word frequency."""
    counts = np.zeros(NUM_CONTEXTS * SYMBOLS, np.int64)
    for texts in arrays.iter_slices(batch):
        words = pc.value_counts(pc.ascii_split_whitespace(texts).flatten())
        code_points, offsets = arrays.to_code_points(words.field("values"))
        symbols = np.insert(symbol_table().take(code_points), offsets[1:], GAP).astype(
            np.int32
        )
        ngrams = symbols.copy()
        in_word = np.ones(len(symbols), bool)
        for lag in range(1, NGRAM_ORDER):
            lagged_symbols = np.roll(symbols, lag)
            in_word &= lagged_symbols != GAP
            ngrams += in_word * lagged_symbols * SYMBOLS**lag
        np.add.at(
            counts,
            ngrams,
            np.repeat(words.field("counts").to_numpy(), np.diff(offsets) + 1),
        )
    counts[0] = 0
    return counts
