"""Test all operators on nulls, duplicates, huge or malformed text, name clashes and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from tests.llm.corpus import generate_prose
from wreckon.llm import (
    bpe,
    licenses,
    packing,
    pieces,
    pii,
    quality_classifier,
    quality_rules,
    queries,
    simhash,
    toxicity,
    vocabularies,
)
from wreckon.sources.tables import create_small_dataframe

TEXT = generate_prose(Random(29))
ROWS = [
    (1, TEXT.encode()),
    (1, TEXT.encode()),
    (1, b"another text under that id"),
    (None, TEXT.encode()),
    (None, None),
    (2, None),
    (3, b""),
    (4, b" \n\t"),
    (5, b"not \xff\xc3 UTF-8 \x00"),
    (6, generate_prose(Random(30), 4000).encode()),
    (7, b"x1" * 10_000),
    (2**63 - 1, "😀".encode()),
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "SCORE",
    "kept",
    "spans",
    "n_words",
    "votes",
    "quality",
    "ids",
    "key",
    "row",
    "words",
    "input",
    "length",
    "offset",
    "pieces",
    "sequence_id",
    "fingerprint",
    "toxic",
    "predicted",
    "odd.name",
)


def scored_for_toxicity(docs):
    labels = docs.selectExpr("doc_id", "explode(array(doc_id % 2, 0, NULL)) AS toxic")
    return toxicity.ToxicityModel.fit(docs, labels).score(docs)


def encoded(docs):
    return bpe.encode(docs, vocabularies.resolve_tokenizer_path(queries.BYTE_RANKS))


def first_pieces_packed(docs):
    chunks = pieces.tokenize_and_chunk(
        docs, vocabularies.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    return packing.pack(chunks).filter("piece = 0")


# Maps each operator to its expected output for null or empty text.
OPERATORS = {
    pii.find_personal_data: {"spans": []},
    scored_for_toxicity: {"predicted": 0},
    quality_rules.judge: {"n_words": 0, "base_failed": True, "kept": False},
    quality_classifier.classify: {"score": 0.0, "kept": False},
    encoded: {"ids": [], "offsets": []},
    licenses.scan: {"n_words": 0, "spans": []},
    simhash.near_duplicates: {"fingerprint": 0, "component_id": 2},
    first_pieces_packed: {"length": 1, "ids": bytes(4)},
}


@pytest.fixture(scope="module")
def results(spark, request):
    def run_operator(operator, rows):
        input_df = create_small_dataframe(
            spark,
            ({"id": id_, "raw": raw} for id_, raw in rows),
            "id BIGINT, raw BINARY",
        )
        extra_columns = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
        result_df = operator(
            input_df.coalesce(2).selectExpr(
                "id AS doc_id", "string(raw) AS text", *extra_columns
            )
        )
        return result_df.dtypes, [
            row.asDict() for row in result_df.drop("text").collect()
        ]

    selected_operators = {
        item.callspec.params["operator"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            operator: [pool.submit(run_operator, operator, rows) for rows in (ROWS, [])]
            for operator in selected_operators
        }


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda operator: operator.__name__)
def test_returns_one_well_defined_result_per_input_row(results, operator):
    dtypes, rows = results[operator][0].result()
    assert len({name.lower() for name, _ in dtypes}) == len(dtypes)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert all(
        OPERATORS[operator].items() <= row.items()
        for row in rows
        if row["doc_id"] in (2, 3)
    )


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda operator: operator.__name__)
def test_empty_input_returns_no_rows_with_same_schema(results, operator):
    assert results[operator][1].result() == (results[operator][0].result()[0], [])
