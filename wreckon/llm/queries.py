"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full tables.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``NAME.parquet``.
When an operator's output is as large as the corpus, its query returns counts and digests instead.
"""

from pyspark.sql import DataFrame, SparkSession

from wreckon.functions.sql import assign, is_in, project
from wreckon.llm import (
    bpe,
    html_extraction,
    licenses,
    neighbours,
    packing,
    pieces,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    toxicity,
    vocabularies,
)
from wreckon.llm.license_templates import BASE_TEMPLATES
from wreckon.sources.tables import read_table

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return read_table(spark, f"{str(data_dir).rstrip('/')}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the four base PII kinds, and all spans as text."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def filter_spans_sql(*kinds: str) -> str:
        return f"filter(spans, s -> {is_in('s.kind', kinds)})"

    counts = {
        f"n_{kind}": f"bigint(size({filter_spans_sql(kind)}))"
        for kind in pii.BASE_KINDS
    }
    base_spans = filter_spans_sql(*pii.BASE_KINDS)
    findings_df = pii.find_personal_data(table(spark, data_dir, "documents"))
    return project(
        findings_df,
        "doc_id",
        **counts,
        base_sha256=f"sha2({format_spans_sql(base_spans)}, 256)",
        spans=format_spans_sql("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = html_extraction.extract(table(spark, data_dir, "pages"))
    return project(
        extracted_df, "page_id", "url", "text", n_chars="bigint(length(text))"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout labels."""
    docs = table(spark, data_dir, "documents")
    training_labels = table(spark, data_dir, "labels").filter(
        f"NOT {toxicity.HELD_OUT}"
    )
    scored_df = toxicity.ToxicityModel.fit(docs, training_labels).score(docs)
    return scored_df.selectExpr(
        "doc_id", f"{toxicity.HELD_OUT} AS held_out", "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, filter decision, posterior quality and failed rules."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return project(
        quality_rules.judge(docs, keep_text=False),
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        objections="array_join(objections, ',')",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained only on weak labels."""
    scored_df = quality_classifier.classify(table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", "score", "kept")


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of the IDs and decoded text."""
    round_trip_df = bpe.round_trip(
        table(spark, data_dir, "documents"),
        vocabularies.resolve_tokenizer_path(BYTE_RANKS),
    )
    return project(
        round_trip_df,
        "doc_id",
        n_tokens="length(packed_ids) DIV 4",
        ids_sha256="sha2(packed_ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose ID is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document positions of the three base licenses, all labels and max similarity."""

    def format_labels_sql(spans: str) -> str:
        return f"array_join(sort_array(array_distinct({spans}.label)), ',')"

    findings_df = licenses.scan(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return project(
        assign(
            findings_df,
            base=f"filter(spans, span -> span.template < {len(BASE_TEMPLATES)})",
        ),
        "doc_id",
        "n_words",
        n_base="bigint(size(base))",
        first_word="array_min(base.first_word)",
        last_word="array_max(base.first_word)",
        base_labels=format_labels_sql("base"),
        labels=format_labels_sql("spans"),
        score="coalesce(array_max(spans.similarity), 0D)",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance at most 2)."""
    groups_df = simhash.near_duplicates(
        table(spark, data_dir, "documents"), 3, max_distance=2
    )
    return assign(groups_df, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's placement."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    chunks_df = pieces.tokenize_and_chunk(
        docs, vocabularies.resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return packing.pack(assign(chunks_df, ids_crc32="crc32(ids)").drop("ids"))
