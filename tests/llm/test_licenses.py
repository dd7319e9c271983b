"""Test diagonal-voting license detection against brute-force search and on corrupted notices."""

import re
from random import Random

from tests.llm.corpus import (
    column,
    make_documents_df,
    generate_prose,
    generate_fuzz_texts,
)
from tests.support import collect_by_key
from wreckon.llm import licenses, queries
from wreckon.llm.license_templates import BASE_TEMPLATES, TEMPLATES, LicenseTemplate

MIT_TEMPLATE = max(
    (template for template in TEMPLATES if template.label == "mit"),
    key=lambda t: len(t.text),
)


def test_base_template_positions_match_brute_force_search(spark, tmp_path):
    fragments = [
        "MIT ",
        "mit-",
        "License ",
        "license.",
        "Apache\n",
        "general ",
        "PUBLIC_",
        "é",
        "İ",
        "\xa0",
        "x ",
        "2",
        "general public license",
        "MİT ",
    ]
    texts = [*generate_fuzz_texts(9, fragments, 600, 14), "mit license " * 3000, None]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    findings = collect_by_key(queries.license_findings(spark, str(tmp_path)), "doc_id")
    assert len(findings) == len(texts)
    for doc_id, text in enumerate(texts):
        words = re.findall(licenses.WORD, (text or "").encode().lower().decode())
        matches = [
            (start, label)
            for start in range(len(words))
            for label, phrase in BASE_TEMPLATES
            if words[start : start + len(phrase.split())] == phrase.lower().split()
        ]
        row = findings[doc_id]
        labels = sorted({label for _, label in matches})
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min((start for start, _ in matches), default=None)
        assert row["last_word"] == max((start for start, _ in matches), default=None)
        assert (row["base_labels"], row["labels"]) == (",".join(labels),) * 2
        assert row["score"] == bool(matches)


def test_neighbouring_diagonals_merge_into_one_verified_span(spark):
    words = re.findall(licenses.WORD, MIT_TEMPLATE.text.lower())
    edited = [
        *words[:10],
        "really",
        "truly",
        *words[10:25],
        *words[26:40],
        "other",
        *words[41:],
    ]
    shuffled = Random(10).sample(words, len(words))
    word_lists = [
        words,
        ["a", "b", *edited, "c"],
        [*words, "x", *words],
        words[:20],
        shuffled,
    ]
    scanned_df = licenses.scan(
        make_documents_df(spark, map(" ".join, word_lists)), [MIT_TEMPLATE]
    )
    actual = [
        [(span["first_word"], span["last_word"], span["similarity"]) for span in spans]
        for spans in column(scanned_df, "spans")
    ]
    num_words = len(words)
    assert actual == [
        [(0, num_words - 1, 1.0)],
        [(2, num_words + 2, (num_words - 2) / (num_words + 1))],
        [(0, num_words - 1, 1.0), (num_words + 1, 2 * num_words, 1.0)],
        [],
        [],
    ]


def test_labels_other_licenses_and_ignores_prose(spark):
    texts = [
        "Licensed under CC BY-NC 4.0.",
        "GNU Lesser General Public License",
        generate_prose(Random(11), 200),
    ]
    labels = [
        {span["label"] for span in spans}
        for spans in column(licenses.scan(make_documents_df(spark, texts)), "spans")
    ]
    assert labels == [{"cc-by-nc"}, {"gpl", "lgpl"}, set()]


def test_supports_single_word_and_empty_templates(spark):
    docs = make_documents_df(spark, ["the WTFPL", "nothing"])
    scanned_df = licenses.scan(
        docs, [LicenseTemplate("blank", " - "), LicenseTemplate("short", "wtfpl")]
    )
    assert [
        [span["label"] for span in spans] for spans in column(scanned_df, "spans")
    ] == [["short"], []]
    assert column(licenses.scan(docs, []), "n_words") == [2, 1]
