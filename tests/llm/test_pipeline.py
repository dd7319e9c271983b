"""End-to-end pipeline tests on a small synthetic corpus with injected defects."""

import struct
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_prose
from tests.llm.test_packing import collect_validated_sequences
from tests.support import collect_rows
from wreckon.llm import queries, vocabularies
from wreckon.sources.tables import create_small_dataframe, write_table

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, n_chars BIGINT, score STRING, kept INT"
)
RANDOM = Random(31)
CLEAN_DOCS = {doc_id: generate_prose(RANDOM) for doc_id in range(150)} | {
    150: generate_prose(RANDOM, 500)
}
TOXIC_DOCS = {
    doc_id: f"{generate_prose(RANDOM)} idiot {generate_prose(RANDOM)} moron"
    for doc_id in range(200, 240)
}
PII_BASE_TEXT = generate_prose(RANDOM)
INJECTED_DOCS = {
    300: f"{generate_prose(RANDOM)} 1d10t and m o r o n",
    301: " ".join(f"{word}$$$" for word in generate_prose(RANDOM).split()),
    302: None,
    303: "",
    304: CLEAN_DOCS[0],
    305: f"{CLEAN_DOCS[150]} more",
    306: f"{PII_BASE_TEXT} ana@example.org",
}


def write_corpus(spark, data_dir, docs: list[tuple]) -> str:
    rows = (
        {"doc_id": doc_id, "text": text, "score": "mine", "kept": 0}
        for doc_id, text in docs
    )
    labels = (
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_DOCS)}
        for doc_id, _ in docs
        if doc_id not in INJECTED_DOCS
    )
    write_table(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(2),
        f"{data_dir}/documents.parquet",
    )
    write_table(
        create_small_dataframe(spark, labels, "doc_id BIGINT, toxic INT"),
        f"{data_dir}/labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    docs = [
        *(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(),
        (1, CLEAN_DOCS[1]),
        (None, CLEAN_DOCS[2]),
    ]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs)
    tables = {"input": queries.table(spark, data_dir, "documents")}
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = write_table(
            stage(spark, [*tables.values()][-1], data_dir), f"{data_dir}/{name}"
        )
    return tables


def test_each_stage_removes_only_expected_documents(outputs):
    ids_by_stage = {
        name: [row["doc_id"] for row in collect_rows(df)]
        for name, df in outputs.items()
    }
    assert set(ids_by_stage["input"]) - set(ids_by_stage["toxicity"]) == {
        *TOXIC_DOCS,
        300,
    }
    assert set(ids_by_stage["toxicity"]) - set(ids_by_stage["quality_rules"]) == {
        301,
        302,
        303,
    }
    assert (
        sorted(ids_by_stage["near_duplicates"])
        == sorted(ids_by_stage["personal_data"])
        == [*CLEAN_DOCS, 306]
    )


def test_stages_before_packing_preserve_schema_and_passthrough_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert {(row["score"], row["kept"]) for row in collect_rows(outputs[name])} == {
            ("mine", 0)
        }


def test_packed_tokens_match_redacted_text(outputs):
    packed_rows = collect_rows(outputs["packing"])
    tokenizer = Tokenizer.from_file(
        vocabularies.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    token_ids = [
        *tokenizer.encode(f"{PII_BASE_TEXT} [EMAIL]", add_special_tokens=False).ids,
        0,
    ]
    assert [row["ids"] for row in packed_rows if row["doc_id"] == 306] == [
        struct.pack(f"<{len(token_ids)}I", *token_ids)
    ]
    assert collect_validated_sequences(packed_rows, 2048)


def test_empty_corpus_returns_empty_output_with_same_schema(spark, outputs, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert result_df.isEmpty() and result_df.dtypes == outputs["packing"].dtypes
