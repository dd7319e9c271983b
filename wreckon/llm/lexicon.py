"""Learn a lexicon of toxic words and stems, and calibrate a toxicity score from their counts.

A term is a prefix of a space-terminated word, so ``"fool "`` matches only that word while
``"fool"`` also matches ``foolish``. A text is scored by the Poisson deviance of its term counts
from those expected in clean text of the same length. This distinguishes two insults in a short
comment from an incidental match in a book. Logistic regression maps the score to a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wreckon.functions.sql import aggregate, assign, project
from wreckon.llm import arrays
from wreckon.llm.frames import append_computed_columns
from wreckon.sources import scratch

SHORTEST_TERM, LONGEST_TERM = 3, 12
MAX_CANDIDATES = 4000

# Minimum support (toxic examples, discounting near-duplicates) and minimum lift over clean examples
# for a stem to become a candidate.
_MIN_SUPPORT, _MIN_LIFT = 2.5, 2

# A term is selected if its score gain on toxic examples, net of clean ones, reaches _MIN_GAIN, or
# if the probability of so skewed a class distribution arising by chance is below exp(-_MIN_SURPRISE).
_MIN_GAIN, _MIN_SURPRISE = 6.0, 16.0

_SIGNATURES = 4
_TYPICAL_WORDS = 1000


@dataclass(frozen=True)
class Lexicon:
    """Terms in precedence order, their per-word rates in clean text, and the logistic coefficients."""

    terms: tuple[str, ...] = ()
    rates: tuple[float, ...] = ()
    slope: float = 0.0
    bias: float = -5.0

    @classmethod
    def fit(cls, examples: DataFrame) -> "Lexicon":
        """Fit on a bounded DataFrame of ``example`` (unique), ``toxic`` (0 or 1) and ``words``.

        All stems are ranked in Spark, and only per-example counts of the top ``MAX_CANDIDATES`` are
        collected to the driver. If either class is missing, the lexicon is empty and classifies
        nothing as toxic.
        """
        examples = examples.filter("size(words) > 0")
        examples = examples.join(
            broadcast(scratch.materialize(_weight_examples(examples))), "example"
        )
        candidates = _find_candidate_stems(examples)
        if not candidates:
            return cls()
        return _GreedyTermSelector(
            candidates, _count_candidates(examples, candidates)
        ).run()

    def probabilities(self, hits: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, given the matched term index (or -1) per word."""
        lengths = arrays.get_sizes(hits)
        row_idx, term_idx, counts = _count_term_hits(hits)
        deviance = _deviance(counts, lengths[row_idx] * np.array(self.rates)[term_idx])
        scores = np.log1p(np.bincount(row_idx, deviance, len(hits)))
        return _logistic(self.slope * scores + self.bias)


def find_first_match(words: pa.Array, terms: Sequence[str]) -> np.ndarray:
    """Return the index of the first matching term for each word, or -1 if none matches."""
    padded_words = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    vocabulary = pa.array(terms, pa.string())
    first_match = np.full(len(words), len(terms), np.int32)
    for length in {len(term) for term in terms}:
        match_idx = pc.index_in(
            pc.utf8_slice_codeunits(padded_words, 0, length), value_set=vocabulary
        )
        first_match = np.minimum(
            first_match, match_idx.fill_null(len(terms)).to_numpy()
        )
    return np.where(first_match < len(terms), first_match, -1)


def _weight_examples(examples: DataFrame) -> DataFrame:
    """Downweight near-duplicates so that each group counts as one example.

    Otherwise, every rare word in a heavily duplicated toxic text would look toxic.
    """
    shingle = (
        "xxhash64(word, get(words, at + 1), get(words, at + 2), get(words, at + 3))"
    )
    hashes = f"sort_array(array_distinct(transform(words, (word, at) -> {shingle})))"
    min_hashes = f"slice({hashes}, 1, {_SIGNATURES})"
    signatures = scratch.materialize(
        project(examples, "example", "toxic", sign=f"explode({min_hashes})")
    )
    signature_counts = aggregate(signatures, ["toxic", "sign"], kin="count(*)")
    joined_df = signatures.join(broadcast(signature_counts), ["toxic", "sign"])
    return aggregate(joined_df, ["example"], weight="1 / median(kin)")


def _find_candidate_stems(examples: DataFrame) -> list[str]:
    """Return the stems most strongly associated with toxic examples, longest first."""
    toxic_total, clean_total = examples.selectExpr(
        "sum(weight * toxic * size(words))", "sum(weight * (1 - toxic) * size(words))"
    ).first()
    if not toxic_total or not clean_total:
        return []
    occurrences = project(
        examples, "toxic", "weight", word="explode(array_distinct(words))"
    )
    word_counts = aggregate(
        occurrences,
        ["word"],
        bad="sum(weight * toxic)",
        good="sum(weight * (1 - toxic))",
    )
    lengths = f"sequence({SHORTEST_TERM}, least(length(word) + 1, {LONGEST_TERM}))"
    exploded_df = assign(
        word_counts.filter(f"length(word) >= {SHORTEST_TERM - 1}"),
        size=f"explode({lengths})",
    )
    stems = assign(exploded_df, term="left(concat(word, ' '), size)")
    stems = aggregate(
        stems, ["term"], bad="round(sum(bad), 6)", good="round(sum(good), 6)"
    )
    expected = f"(good + 1) * {toxic_total / clean_total}D"
    deviance = expr(f"bad * ln(bad / ({expected})) - bad + {expected}")
    candidates = stems.filter(
        f"bad >= {_MIN_SUPPORT} AND bad * {clean_total / toxic_total}D >= {_MIN_LIFT} * good"
    )
    top_candidates = candidates.orderBy(deviance.desc(), "term").limit(MAX_CANDIDATES)
    return sorted(
        (row.term for row in top_candidates.collect()),
        key=lambda term: (-len(term), term),
    )


def _count_candidates(examples: DataFrame, candidates: list[str]) -> pa.Table:
    """Count candidate occurrences per example, assigning each word to its longest match."""

    def count_batch(words: pa.Array) -> list:
        lengths = arrays.get_sizes(words)
        hits = arrays.as_lists(
            find_first_match(words.flatten(), candidates),
            arrays.sizes_to_offsets(lengths),
        )
        row_idx, term_idx, counts = _count_term_hits(hits)
        offsets = np.searchsorted(row_idx, np.arange(len(words) + 1))
        return [
            lengths,
            arrays.as_lists(term_idx, offsets),
            arrays.as_lists(counts, offsets),
        ]

    ddl = "length long, terms array<int>, counts array<int>"
    return (
        append_computed_columns(examples, count_batch, ddl, "words")
        .drop("words")
        .toArrow()
        .sort_by("example")
    )


class _GreedyTermSelector:
    """Greedy forward selection of terms. Each word counts toward the first selected term it matches."""

    def __init__(self, candidates: list[str], term_counts: pa.Table):
        self.candidates = candidates
        self.toxic = term_counts["toxic"].to_numpy() == 1
        self.weight = term_counts["weight"].to_numpy()
        self.length = term_counts["length"].to_numpy()
        terms = term_counts["terms"].combine_chunks()
        term_to_idx = {term: i for i, term in enumerate(candidates)}
        stems = pa.array(
            [
                [
                    term_to_idx[term[:size]]
                    for size in range(len(term) + 1)
                    if term[:size] in term_to_idx
                ]
                for term in candidates
            ]
        ).take(terms.flatten())
        # Expand each count into one entry per candidate that is a prefix of the counted term.
        self.source = pc.list_parent_indices(stems).to_numpy()
        self.claimant = stems.flatten().to_numpy()
        self.count = (
            term_counts["counts"].combine_chunks().flatten().to_numpy()[self.source]
        )
        row_idx = pc.list_parent_indices(terms).to_numpy()[self.source]
        packed_keys, self.cell = np.unique(
            row_idx << 32 | self.claimant, return_inverse=True
        )
        self.example = packed_keys >> 32
        self.term = packed_keys & 0xFFFFFFFF

    def run(self) -> Lexicon:
        selected = {}
        total_deviance = np.zeros(len(self.toxic))
        is_toxic = self.toxic[self.example]
        weights = self.weight[self.example]
        while True:
            counts = np.bincount(self.cell, self.count)
            rates = self._clean_rates(counts)
            added_deviance = _deviance(
                counts, self.length[self.example] * rates[self.term]
            )
            score_delta = weights * np.log1p(
                added_deviance / (1 + total_deviance[self.example])
            )
            gain = self._by_term(np.where(is_toxic, score_delta, -score_delta)).round(6)
            is_eligible = (gain >= _MIN_GAIN) | (gain > 0) & (
                self._leaning(counts > 0) >= _MIN_SURPRISE
            )
            if not is_eligible.any():
                coefs = _fit_logistic_regression(
                    np.log1p(total_deviance), self.toxic, self.weight
                )
                return Lexicon(tuple(selected), tuple(selected.values()), *coefs)
            best_idx = np.where(is_eligible, gain, 0).argmax()
            selected[self.candidates[best_idx]] = float(rates[best_idx])
            total_deviance[self.example[self.term == best_idx]] += added_deviance[
                self.term == best_idx
            ]
            self.count = self.count * ~np.isin(
                self.source, self.source[self.claimant == best_idx]
            )

    def _clean_rates(self, counts: np.ndarray) -> np.ndarray:
        """Return each term's rate across all clean text or, if higher, in clean texts containing it.

        A harmless stem can be common within a language even if that language is rare in the corpus.
        """
        clean_counts = self.weight[self.example] * ~self.toxic[self.example] * counts
        overall_rates = (self._by_term(clean_counts) + 0.5) / (
            self.weight * self.length
        )[~self.toxic].sum()
        context_lengths = (
            self._by_term(clean_counts * self.length[self.example]) + _TYPICAL_WORDS
        )
        return np.maximum(
            overall_rates, self._by_term(clean_counts * (counts - 1)) / context_lengths
        )

    def _leaning(self, is_present: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of each term's class distribution against chance."""
        base_rate = np.average(self.toxic, weights=self.weight * self.length)
        weights = self.weight[self.example] * is_present
        is_toxic = self.toxic[self.example]
        n_toxic = self._by_term(weights * is_toxic) + 1e-9
        n_clean = self._by_term(weights * ~is_toxic) + 1e-9
        total = n_toxic + n_clean
        return n_toxic * np.log(n_toxic / (total * base_rate)) + n_clean * np.log(
            n_clean / (total * (1 - base_rate))
        )

    def _by_term(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.term, values, len(self.candidates))


def _count_term_hits(hits: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row index, term index, count) arrays from lists of term indices, ignoring -1."""
    terms = hits.flatten().to_numpy()
    positions = np.flatnonzero(terms >= 0)
    row_idx = np.searchsorted(
        np.cumsum(arrays.get_sizes(hits)), positions, side="right"
    )
    packed_keys, counts = np.unique(
        row_idx << 32 | terms[positions], return_counts=True
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _deviance(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    clipped = np.maximum(observed, expected)
    return clipped * np.log(clipped / expected) - clipped + expected


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit slope and bias by Newton's method, with light L2 regularization for separable classes."""
    features = np.column_stack([scores, np.ones(len(scores))])
    l2_penalty = 0.02
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _logistic(features @ coefs)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        coefs += np.linalg.solve(
            hessian, features.T @ (weights * (labels - probs)) - l2_penalty * coefs
        )
    return coefs.tolist()
