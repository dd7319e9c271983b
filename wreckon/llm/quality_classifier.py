"""Weakly supervised quality classifier that needs no manual labels.

Overlapping labeling functions vote on each document and :mod:`wreckon.llm.label_model` converts the
votes into soft labels. These train a logistic regression on hashed features, which generalizes to
documents where all labeling functions abstain and scores new text without running them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wreckon.functions.sql import assign, project
from wreckon.llm import arrays
from wreckon.llm.frames import append_computed_columns, hash_sample
from wreckon.llm.label_model import LabelingFunction, LabelModel, build_votes_sql
from wreckon.llm.quality_rules import RULES
from wreckon.llm.text_measures import with_text_measures
from wreckon.sources import scratch

_BUCKET_BITS = 10
BUCKETS = 2**_BUCKET_BITS

_SHAPE_NGRAM_SIZE = 3
_ROWS_PER_TRAINING_TASK = 5000

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over :func:`compute_hashed_features`, and the label model used to train it."""

    teacher: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labeling_functions: Mapping[str, LabelingFunction] = RULES,
        max_examples: int = 20_000,
    ) -> "QualityClassifier":
        """Fit the label model on all ``docs``, then train on at most ``max_examples`` texts.

        The sample consists of the distinct texts with the smallest hashes, so duplicates count once
        and row order does not matter. Texts with no words are excluded. If the sample is empty,
        every text with at least one word scores 0.5.
        """
        votes_df = project(
            with_text_measures(docs),
            "n_words",
            key="xxhash64(text)",
            votes=build_votes_sql(labeling_functions),
        )
        votes_df = scratch.materialize(votes_df)
        label_model = LabelModel.fit(votes_df, labeling_functions)
        labeled_df = project(
            votes_df.filter("n_words > 0"), "key", good=label_model.posterior()
        )
        sample_df = hash_sample(labeled_df, "key", max_examples, good="max(good)")
        if not (sample_size := sample_df.count()):
            return cls(label_model, np.zeros(BUCKETS), 0.0)
        texts_df = project(docs, "text", key="xxhash64(text)").join(
            broadcast(sample_df), "key"
        )
        train_df = append_computed_columns(
            texts_df.dropDuplicates(["key"]), _featurize_batch, "features array<float>"
        )
        train_df = scratch.materialize(train_df.select("features", "good"))
        model = _fit_soft_labels(
            train_df.coalesce(1 + sample_size // _ROWS_PER_TRAINING_TASK)
        )
        return cls(label_model, model.coefficients.toArray(), model.intercept)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Append ``score`` (the probability of good quality) and ``kept`` (``score >= threshold``).

        Null, empty or blank text scores 0. Rows are scored independently, and the output columns
        replace input columns of the same name.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            features = compute_hashed_features(texts)
            margins = (features * self.weights).sum(axis=1) + self.bias
            scores = np.where(
                features.any(axis=1), 0.5 + 0.5 * np.tanh(margins / 2), 0.0
            )
            return [scores, scores >= threshold]

        return append_computed_columns(docs, score_batch, "score double, kept boolean")


def classify(docs: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """Fit a :class:`QualityClassifier` on ``docs`` with ``options``, then score them."""
    return QualityClassifier.fit(docs.select("text"), **options).score(docs, threshold)


def compute_hashed_features(texts: pa.Array) -> np.ndarray:
    """Return ``BUCKETS`` values per text: the square root of each bucket's relative frequency.

    The features are character shape trigrams (``Hello, 42!`` has the shape ``Aa, 0!``) and each
    word's length or repetition pattern. They capture form rather than content, so they generalize
    across languages and topics.
    """
    words = pc.ascii_split_whitespace(texts)
    flat_words = words.flatten()
    is_nonempty = arrays.get_sizes(flat_words) > 0
    text_indices = pc.list_parent_indices(words).to_numpy()[is_nonempty]
    word_freqs = _compute_bucket_frequencies(
        text_indices,
        _extract_word_features(flat_words.filter(is_nonempty), text_indices),
        len(texts),
    )
    shape_freqs = _compute_bucket_frequencies(*_extract_shape_ngrams(texts), len(texts))
    return np.sqrt(word_freqs + shape_freqs * word_freqs.any(axis=1, keepdims=True))


def _featurize_batch(texts: pa.Array) -> list[pa.Array]:
    return [
        arrays.as_lists(
            compute_hashed_features(texts).ravel(), BUCKETS * np.arange(len(texts) + 1)
        )
    ]


def _compute_bucket_frequencies(
    text_indices: np.ndarray, features: np.ndarray, n_texts: int
) -> np.ndarray:
    buckets = (
        features.astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)
    ).view(np.int64)
    counts = np.bincount(text_indices * BUCKETS + buckets, minlength=n_texts * BUCKETS)
    counts = counts.reshape(n_texts, BUCKETS).astype(np.float32)
    return counts / counts.sum(axis=1, keepdims=True).clip(min=1)


def _extract_word_features(words: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Encode each word as its length, or as a negated bitmask of matches in the previous three."""
    codes = words.dictionary_encode().indices.to_numpy()
    repeat_bits = np.zeros(len(words), np.int64)
    for lag in (1, 2, 3):
        is_repeat = (codes[lag:] == codes[:-lag]) & (
            text_indices[lag:] == text_indices[:-lag]
        )
        repeat_bits[lag:] += is_repeat << lag
    return np.where(
        repeat_bits > 0, -repeat_bits, pc.utf8_length(words).to_numpy().clip(max=30)
    )


def _extract_shape_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = arrays.to_code_points(texts)
    shapes = _build_shape_table().take(code_points)
    is_run_start = np.append(arrays.mark_run_starts(shapes), False)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    shapes = shapes[run_starts].astype(np.int64)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(run_starts, offsets))
    )
    ngrams = shapes.copy()
    for lag in range(1, _SHAPE_NGRAM_SIZE):
        ngrams[lag:] |= (
            shapes[:-lag] * (text_indices[lag:] == text_indices[:-lag])
        ) << 21 * lag
    return text_indices, ngrams


@cache
def _build_shape_table() -> np.ndarray:
    characters = arrays.all_characters()
    table = np.arange(len(characters), dtype=np.uint32)
    for predicate, shape in (
        (pc.utf8_is_alpha, "a"),
        (pc.utf8_is_upper, "A"),
        (pc.utf8_is_digit, "0"),
    ):
        table[np.asarray(predicate(characters))] = ord(shape)
    return table


def _fit_soft_labels(train_df: DataFrame):
    """Fit a logistic regression on soft labels.

    Each example yields a positive row weighted by its posterior and a negative row weighted by the
    complement.
    """
    weighted_df = train_df.selectExpr(
        "features", "stack(2, 1D, good, 0D, 1 - good) AS (label, weight)"
    )
    weighted_df = assign(weighted_df, weight="greatest(weight, 1e-6)").withColumn(
        "features", array_to_vector("features")
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-5, standardization=False, maxIter=40, tol=1e-5
    )
    return estimator.fit(weighted_df)
