"""Test text metrics against brute force, and the label model and classifier against true labels."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    column,
    make_documents_df,
    generate_prose,
    generate_fuzz_texts,
)
from tests.support import collect_by_key, get_physical_plan
from wreckon.llm import quality_classifier, quality_rules, queries
from wreckon.llm.label_model import (
    LabelingFunction,
    build_votes_sql,
    estimate_accuracies,
)
from wreckon.llm.text_measures import with_text_measures


def compute_reference_counts(text: str) -> dict[str, int]:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def generate_low_quality_texts(rng: Random) -> list[str]:
    """Generate four low-quality texts: all caps, symbol-heavy, keyword list and repeated words."""
    words = generate_prose(rng).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word + rng.choice("#$%") * 3 for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word} {word} {word}" for word in words),
    ]


def test_counts_match_brute_force(spark):
    fragments = [
        "a ",
        "a ",
        "b ",
        "a b a b ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "#",
        "<>",
        "😀",
        "\x85",
    ]
    texts = [
        *generate_fuzz_texts(18, fragments, 500, 40),
        "a " * 5,
        "a " * 6,
        generate_prose(Random(18), 3000) * 2,
        None,
    ]
    metrics = collect_by_key(
        with_text_measures(make_documents_df(spark, texts)), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        assert (
            compute_reference_counts(text or "").items() <= metrics[doc_id].items()
        ), text


def test_rules_use_no_python_udfs(spark):
    docs_df = make_documents_df(spark, ["some text"])
    plans = get_physical_plan(with_text_measures(docs_df)) + get_physical_plan(
        quality_rules.judge(docs_df)
    )
    assert not any(name in plans for name in ("Python", "Arrow", "Pandas"))


def test_estimates_accuracies_from_vote_agreement_without_labels():
    rng = np.random.default_rng(19)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.06)
    assert list(estimated) == sorted(estimated, reverse=True)


def test_downweights_rule_that_disagrees_with_other_rules(spark):
    rng = Random(20)
    texts = [
        *(generate_prose(rng) for _ in range(200)),
        *(text for _ in range(10) for text in generate_low_quality_texts(rng)),
    ]
    rules = quality_rules.RULES | {"fussy": LabelingFunction(bad="n_words % 2 = 0")}
    verdicts_df = quality_rules.judge(make_documents_df(spark, texts), rules)
    assert column(verdicts_df, "kept") == [True] * 200 + [False] * 40
    assert ["fussy"] in column(verdicts_df, "objections")


def test_base_thresholds_override_votes(spark):
    words = generate_prose(Random(21), 20).split()
    repetitive_texts = [
        " ".join([*words[:5], *words[10 : 10 + filler_count], *words[:5]])
        for filler_count in (40, 39)
    ]
    verdicts_df = quality_rules.judge(
        make_documents_df(
            spark, [" ".join(words[:10]), " ".join(words[:9]), *repetitive_texts]
        )
    )
    assert column(verdicts_df, "base_failed") == [False, True, False, True]
    assert column(verdicts_df, "kept") == [True, False, True, False]


def test_rejects_too_many_labeling_functions():
    with pytest.raises(ValueError, match="patterns"):
        build_votes_sql({str(index): LabelingFunction("a", "b") for index in range(13)})


def test_features_are_independent_of_other_texts_in_batch():
    texts = generate_fuzz_texts(22, ["a ", "B", "1", "!", "é", " ", "\n"], 200, 8)
    unbatched_features = [
        quality_classifier.compute_hashed_features(pa.array([text]))[0]
        for text in texts
    ]
    assert np.array_equal(
        quality_classifier.compute_hashed_features(pa.array(texts)), unbatched_features
    )


def test_classifier_recall_on_holdout_documents(spark, supplied):
    docs_df, labels_df = (
        queries.table(spark, supplied, name) for name in ("documents", "labels")
    )
    model = quality_classifier.QualityClassifier.fit(
        docs_df.join(labels_df, "doc_id", "anti"), max_examples=500
    )
    confusion = Counter(
        (row.quality, row.kept)
        for row in model.score(docs_df.join(labels_df, "doc_id")).collect()
    )
    assert confusion[1, True] >= 0.98 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] >= 0.9 * (confusion[0, True] + confusion[0, False])


def test_verdicts_match_manual_labels(spark, supplied):
    verdicts_df = (
        queries.quality_verdicts(spark, supplied)
        .where("NOT base_failed")
        .drop("quality")
    )
    labeled_df = verdicts_df.join(queries.table(spark, supplied, "labels"), "doc_id")
    assert labeled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.99
