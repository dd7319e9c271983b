"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``; TOKENIZER_DIR points to the
tokenizer directory. Each stage consumes the full output of the previous stage. All stages except
the last preserve their input columns, and all return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wreckon.functions.sql import assign
from wreckon.llm import (
    packing,
    pieces,
    pii,
    quality_rules,
    simhash,
    toxicity,
    vocabularies,
)
from wreckon.llm.queries import WORD_TOKENIZER, table
from wreckon.session import get_session
from wreckon.sources import scratch
from wreckon.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the training labels and drop toxic documents. Keeps null and empty texts."""
    train_labels = table(spark, sf_dir, "labels").filter(f"NOT {toxicity.HELD_OUT}")
    return toxicity.ToxicityModel.fit(docs, train_labels).keep_clean(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, and null texts stay null."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its sequence position, token ``ids`` and their checksum.

    Chunks are materialized first so that no task holds both the tokenizer and the bins in memory.
    """
    chunks = pieces.tokenize_and_chunk(
        docs.select("doc_id", "text"),
        vocabularies.resolve_tokenizer_path(WORD_TOKENIZER),
    )
    packed = assign(packing.pack(scratch.materialize(chunks)), ids_crc32="crc32(ids)")
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to Parquet in shared storage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch.new_scratch_path(spark, name)
        with scratch.released_afterwards(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the training sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(get_session(), arguments.tables)).write.parquet(
        arguments.output
    )
