"""Queries for ingesting and validating raw files."""

from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents import ingestion
from wreckon.operators import checksums
from wreckon.plans import ingest
from wreckon.sources.dataset import Dataset


def ingest_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw files as string columns, rejecting files and lines that cannot be parsed."""
    data = Dataset(spark, folder)
    rows = ingest.run(data.file_lines(), data.config, data.output("ingest"))
    return rows.withColumnRenamed("arquivo_origem", "arquivo").drop("recebido_em")


def raw_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each raw file's header differs from the data dictionary and whether it is accepted."""
    data = Dataset(spark, folder)
    return ingestion.check_headers(data.file_lines(), data.config.dictionary)


def line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each raw file's lines by outcome: loaded, malformed, rejected with the file, or blank."""
    data = Dataset(spark, folder)
    return ingestion.reconcile_line_counts(data.file_lines(), data.config.dictionary)


def file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and SHA-256 of each raw file, so a report can be traced to its input."""
    return checksums.file_checksums(Dataset(spark, folder).file_lines())
