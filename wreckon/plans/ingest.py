"""Load raw files into a table of string columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents.ingestion import parse_files
from wreckon.config import Config
from wreckon.functions.sql import assign
from wreckon.operators.checksums import file_checksums, checksum_stored_files
from wreckon.operators.joins import union_all
from wreckon.sources import files, raw_files
from wreckon.sources.tables import (
    is_table,
    read_table,
    require_columns,
    create_small_dataframe,
    write_tables,
)


def run(
    lines: DataFrame,
    config: Config,
    output: str,
    line_offset: int = 0,
    skipped: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``rows``, ``headers``, ``refused_files``, ``rejected_lines`` and ``summary.json``.

    Returns the rows, which carry their file in ``arquivo_origem`` and, if the lines have one, their
    ``recebido_em``. Line numbers are raised by ``after_line``, so that deliveries which are loaded
    one after another keep their order. ``skipped`` holds the reason for each file without lines.
    """
    require_columns(
        lines, ("linha_origem", "arquivo", "conteudo"), "the table of file lines"
    )
    spark = lines.sparkSession
    received_at_sql = (
        "recebido_em" if "recebido_em" in lines.columns else "CAST(NULL AS TIMESTAMP)"
    )
    lines = assign(
        lines,
        linha_origem=f"linha_origem + {line_offset}L",
        recebido_em=received_at_sql,
    )
    parsed = parse_files(lines, config.dictionary)
    skipped_records = [
        {"arquivo": name, "motivo": reason} for name, reason in (skipped or {}).items()
    ]
    skipped_files = create_small_dataframe(
        spark, skipped_records, "arquivo STRING, motivo STRING"
    )
    rejected_files = union_all(parsed.refused_files, skipped_files)
    tables = write_tables(
        output, **parsed._replace(refused_files=rejected_files)._asdict()
    )
    line_count, last_line = lines.selectExpr(
        "count(*)", f"coalesce(max(linha_origem), {line_offset}L)"
    ).first()
    files.write_json(
        spark,
        f"{output}/summary.json",
        {"linhas": line_count, "ultima_linha": last_line},
    )
    return tables["rows"]


def run_on_path(
    spark: SparkSession, path: str, config: Config, output: str, line_offset: int = 0
) -> DataFrame:
    """Ingest raw files or a table of lines; ``recebido_em`` defaults to file modification time."""
    if not is_table(spark, path):
        lines = raw_files.read_lines(spark, path)
        skipped = raw_files.find_skipped_files(spark, path)
        return run(lines, config, output, line_offset, skipped)
    lines = read_table(spark, path)
    if "recebido_em" not in lines.columns:
        lines = assign(lines, recebido_em="_metadata.file_modification_time")
    return run(lines, config, output, line_offset)


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return the size and SHA-256 of each raw file at ``path``, or each file in a table of lines."""
    if is_table(spark, path):
        return file_checksums(read_table(spark, path))
    return checksum_stored_files(spark, path)


def get_last_line_number(spark: SparkSession, output: str) -> int:
    """Return the highest line number assigned by the :func:`run` that wrote to ``output``."""
    return files.read_json(spark, f"{output.rstrip('/')}/summary.json")["ultima_linha"]
