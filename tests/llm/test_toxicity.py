"""Test deobfuscation and toxicity scoring on synthetic text with obfuscated insults."""

import os
from collections import Counter
from itertools import product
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
from tests.support import collect_by_key
from wreckon.llm import deobfuscation, queries, toxicity
from wreckon.llm.character_model import GAP, symbol_table
from wreckon.sources.tables import create_small_dataframe

INSULTS = ["idiot", "stupid", "moron", "loser"]


def generate_toxic_text(rng: Random, words: list[str], num_sentences: int = 6) -> str:
    return " ".join(
        f"{generate_prose(rng, num_sentences // len(words))} {word}" for word in words
    )


@pytest.fixture(scope="module")
def training(spark):
    """Build 400 labeled documents (every fourth toxic) plus 200 near-duplicates of a toxic one."""
    rng = Random(23)
    texts = [
        (
            generate_prose(rng)
            if doc_id % 4
            else generate_toxic_text(rng, rng.sample(INSULTS, 2))
        )
        for doc_id in range(400)
    ]
    texts += [f"{texts[0]} weather forecast {index}" for index in range(200)]
    labels = (
        {"doc_id": doc_id, "toxic": int(doc_id % 4 == 0 or doc_id >= 400)}
        for doc_id in range(600)
    )
    return make_documents_df(spark, texts), create_small_dataframe(
        spark, labels, "doc_id BIGINT, toxic INT"
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.ToxicityModel.fit(*training)


def test_lexicon_contains_only_insults_despite_near_duplicates(model):
    assert sorted(model.lexicon.terms) == sorted(f"{word} " for word in INSULTS)


def test_character_probabilities_sum_to_one(model):
    assert np.exp(-model.characters.costs[1:]).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_deobfuscation_restores_insults_without_corrupting_plain_text(spark, model):
    expected_by_input = {
        "1d10t and $tup!d m0r0n": "idiot and stupid moron",
        "the I D I O T  is a l.o.s.e.r": "the idiot is a loser",
        "stuuuupid morooooon!!!": "stupid moron!!!",
        "st*pid іdіоt m 0 r 0 n": "stupid idiot moron",
        "Bare, mito. 1 2 3 2024 (luka)": "bare, mito. 1 2 3 2024 (luka)",
        "привет 世界": "привет 世界",
        None: "",
    }
    restored_df = deobfuscation.deobfuscate(
        make_documents_df(spark, expected_by_input), model.characters
    )
    assert column(restored_df, "restored") == list(expected_by_input.values())


def test_viterbi_finds_minimum_cost_path(model):
    def compute_model_cost(text: str) -> float:
        context, total = np.zeros(1, int), 0.0
        for symbol in (*symbol_table()[[*map(ord, text)]], GAP):
            context, (cost,) = model.characters.step(context, symbol)
            total += cost
        return total

    tokens = [
        token for token in generate_fuzz_texts(24, [*"10$.idot", "oo"], 150, 5) if token
    ]
    for token, decoded in zip(
        tokens, deobfuscation.decode(pa.array(tokens), model.characters)
    ):
        candidates, costs = deobfuscation.build_lattice(
            np.array([*map(ord, token)], np.uint32), np.zeros(len(token), int)
        )
        min_costs = {}
        for path in product(*(np.flatnonzero(np.isfinite(row)) for row in costs)):
            code_points = candidates[range(len(token)), path]
            text = "".join(
                map(chr, code_points[code_points != deobfuscation.DELETION_SENTINEL])
            )
            total = costs[range(len(token)), path].sum() + compute_model_cost(text)
            min_costs[text] = min(total, min_costs.get(text, total))
        assert min_costs[decoded.as_py()] == pytest.approx(
            min(min_costs.values()), abs=1e-3
        )


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    rng = Random(25)
    obfuscated_insults = [
        ["1d1ot", "5tupid"],
        ["m o r o n", "l-o-s-e-r"],
        ["idiooooot", "LOOOSER"],
    ]
    text_with_toxic_suffix = f"{generate_prose(rng, 2000)} {'m0ron idi0t l0ser ' * 3}"
    toxic_texts = [
        *(generate_toxic_text(rng, words) for words in obfuscated_insults),
        text_with_toxic_suffix,
    ]
    clean_texts = [generate_prose(rng, 2000), "weather forecast", "", None]
    docs_df = make_documents_df(spark, [*toxic_texts, *clean_texts])
    assert column(model.score(docs_df), "predicted") == [1] * 4 + [0] * 4
    assert column(model.keep_clean(docs_df), "text") == clean_texts


def test_single_class_labels_produce_empty_lexicon(training):
    docs_df, labels_df = training
    assert (
        toxicity.ToxicityModel.fit(docs_df, labels_df.filter("toxic = 1")).lexicon.terms
        == ()
    )


def test_holdout_labels_do_not_leak_into_scores(spark, training, tmp_path):
    docs_df, labels_df = training
    flipped_df = labels_df.selectExpr(
        "doc_id", f"IF({toxicity.HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    results = []
    for name, df in (("true", labels_df), ("flipped", flipped_df)):
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        results.append(
            collect_by_key(
                queries.toxicity_scores(spark, f"{tmp_path}/{name}"), "doc_id"
            )
        )
    assert results[0] == results[1] and any(
        row["held_out"] for row in results[0].values()
    )


def test_holdout_f1_score_across_four_languages(spark, supplied):
    data_dir = os.path.join(os.path.dirname(supplied), "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(queries.table(spark, data_dir, "labels"), "doc_id")
    confusion = Counter((row.toxic, row.predicted) for row in labeled_df.collect())
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.93
    )
