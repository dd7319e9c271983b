"""Toxicity scoring that is robust to leetspeak, spaced-out letters and repeated characters.

Texts are first deobfuscated by :mod:`wreckon.llm.deobfuscation`, using a character model fitted on
the whole corpus, and then scored by a :class:`Lexicon` trained on deobfuscated, labelled texts. A
score depends only on the text. Scoring needs no shuffle and broadcasts a fixed-size model.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wreckon.functions.sql import aggregate, project
from wreckon.llm import arrays, deobfuscation
from wreckon.llm.character_model import GAP, CharacterModel, symbol_table
from wreckon.llm.frames import (
    append_computed_columns,
    hash_sample,
    apply_with_isolated_columns,
)
from wreckon.llm.lexicon import Lexicon, find_first_match
from wreckon.sources import scratch

THRESHOLD = 0.3

# Selects the 25% of documents whose labels are held out of training for model evaluation.
HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, FALSE)"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: a character model for deobfuscation and a lexicon for scoring."""

    characters: CharacterModel
    lexicon: Lexicon

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 12_000
    ) -> "ToxicityModel":
        """Fit the character model on all ``docs`` and the lexicon on a labelled sample.

        ``labels`` has ``doc_id`` and ``toxic``; up to ``max_examples`` ids with the smallest hashes
        are sampled. Null ids and labels are ignored. An id with multiple labels is toxic if any of
        them is, and an id with multiple texts uses the one that sorts first. With no usable labels,
        no text is classified as toxic.
        """
        docs = docs.select("doc_id", "text")
        characters = CharacterModel.fit(docs)
        valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        sampled_labels = hash_sample(
            valid_labels, "doc_id", max_examples, toxic="max(int(int(toxic) > 0))"
        )
        texts = docs.join(broadcast(sampled_labels), "doc_id")
        texts = aggregate(texts, ["doc_id", "toxic"], text="min(text)")
        characters_bc = docs.sparkSession.sparkContext.broadcast(characters)
        deobfuscated = append_computed_columns(
            texts,
            lambda batch: [_flat_map_units(batch, _deobfuscate_words, characters_bc)],
            "words array<string>",
        )
        examples = scratch.materialize(
            project(deobfuscated, "toxic", "words", example="doc_id")
        )
        return cls(characters, Lexicon.fit(examples))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Append ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        A null or empty text scores the same as a text with no lexicon matches. Rows are scored
        independently, and existing columns with the same names are overwritten.
        """
        characters_bc = docs.sparkSession.sparkContext.broadcast(self.characters)
        lexicon = self.lexicon

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            scores = lexicon.probabilities(
                _flat_map_units(texts, _match_lexicon_terms, characters_bc, lexicon)
            )
            return [scores, (scores >= threshold).astype(np.int32)]

        return append_computed_columns(docs, score_batch, "score double, predicted int")

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the schema of ``docs``."""

        def drop_toxic(df: DataFrame) -> DataFrame:
            return self.score(df, threshold).filter("predicted = 0")

        return apply_with_isolated_columns(docs, drop_toxic, "text")


def _flat_map_units(texts: pa.Array, per_unit: Callable, *models) -> pa.Array:
    """Flat-map ``per_unit`` over each text's units, caching the results on each worker."""
    units, offsets = deobfuscation.split_units(texts)
    return arrays.join_lists(
        arrays.resident(_get_unit_cache, per_unit, *models)(units), offsets
    )


def _get_unit_cache(per_unit: Callable, *models) -> arrays.BatchCache:
    return arrays.BatchCache(partial(per_unit, *models))


def _deobfuscate_words(characters: Broadcast, units: pa.Array) -> pa.Array:
    """Decode each unit and tokenize it into alphanumeric words."""
    code_points, offsets = arrays.to_code_points(
        deobfuscation.decode(units, characters.value)
    )
    unit_ids, _ = arrays.expand_runs(np.diff(offsets))
    is_alnum = symbol_table().take(code_points) != GAP
    word_starts = np.flatnonzero(arrays.mark_run_starts(unit_ids, is_alnum)[is_alnum])
    words = arrays.from_code_points(
        code_points[is_alnum], np.append(word_starts, is_alnum.sum())
    )
    return arrays.as_lists(
        words, np.searchsorted(unit_ids[is_alnum][word_starts], np.arange(len(offsets)))
    )


def _match_lexicon_terms(
    characters: Broadcast, lexicon: Lexicon, units: pa.Array
) -> pa.Array:
    words = _deobfuscate_words(characters, units)
    return arrays.as_lists(
        find_first_match(words.flatten(), lexicon.terms), words.offsets
    )
