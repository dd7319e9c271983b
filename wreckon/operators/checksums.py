"""Compute file sizes and SHA-256 checksums from stored files or from numbered lines."""

import hashlib
import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from wreckon.functions.sql import aggregate, assign, project
from wreckon.operators.ranking import with_global_row_number
from wreckon.session import get_shuffle_partitions
from wreckon.sources import files
from wreckon.sources.tables import create_small_dataframe

_LINES_PER_BLOCK = 64


def checksum_stored_files(spark: SparkSession, path: str) -> DataFrame:
    """Compute the size and SHA-256 of the raw bytes of every file at ``path``.

    Executors stream the files through Arrow's file systems, so there is no file size limit.
    """

    def hash_files(batches):
        for batch in batches:
            for uri in batch["arquivo"].to_pylist():
                arrow_uri = quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@")
                filesystem, file_path = FileSystem.from_uri(arrow_uri)
                with filesystem.open_input_file(file_path) as stream:
                    sha256 = hashlib.file_digest(stream, "sha256").hexdigest()
                    record = {
                        "arquivo": uri,
                        "tamanho_bytes": stream.tell(),
                        "sha256": sha256,
                    }
                yield pa.RecordBatch.from_pylist([record])

    file_records = [
        {"arquivo": entry.uri}
        for entry in files.list_files(spark, files.require_path(spark, path))
    ]
    uris_df = create_small_dataframe(spark, file_records, "arquivo STRING").repartition(
        get_shuffle_partitions(spark)
    )
    return uris_df.mapInArrow(
        hash_files, "arquivo STRING, tamanho_bytes BIGINT, sha256 STRING"
    )


def combine_checksums(checksums_df: DataFrame) -> str:
    """Return the SHA-256 of a listing with one ``SHA256 NAME`` line per file, sorted by name."""
    lines_df = project(
        with_global_row_number(checksums_df.sort("arquivo")),
        linha_origem="position",
        conteudo="CAST(concat(sha256, ' ', arquivo) AS BINARY)",
        arquivo="'listing'",
    )
    checksum_row = file_checksums(lines_df).first()
    return checksum_row.sha256 if checksum_row else hashlib.sha256().hexdigest()


def file_checksums(lines_df: DataFrame) -> DataFrame:
    """Compute the line count, size and SHA-256 per ``arquivo``, terminating each line with LF.

    Lines are sorted and concatenated into small blocks in parallel. SHA-256 is inherently
    sequential, so a single task must process all blocks of a file, but it streams them through
    the hash without loading the whole file into memory.
    """
    sorted_lines_sql = (
        "sort_array(collect_list(struct(linha_origem, conteudo))).conteudo"
    )
    block_text_sql = (
        f"concat(array_join(CAST({sorted_lines_sql} AS ARRAY<STRING>), '\\n'), '\\n')"
    )
    blocks_df = aggregate(
        assign(lines_df, block=f"linha_origem DIV {_LINES_PER_BLOCK}"),
        ["arquivo", "block"],
        linhas="count(*)",
        bytes=f"CAST({block_text_sql} AS BINARY)",
    )

    # Nested so that it is pickled by value and executors do not need to import this package.
    def hash_files(batches):
        def finalize_digest(record):
            return record | {"sha256": record["sha256"].hexdigest()}

        record = None
        for batch in batches:
            completed = []
            for file_name, line_count, block in zip(
                batch["arquivo"], batch["linhas"], batch["bytes"]
            ):
                if record is None or record["arquivo"] != file_name.as_py():
                    completed += [finalize_digest(record)] if record else []
                    record = {
                        "arquivo": file_name.as_py(),
                        "linhas": 0,
                        "tamanho_bytes": 0,
                    }
                    record["sha256"] = hashlib.sha256()
                record["linhas"] += line_count.as_py()
                record["tamanho_bytes"] += block.as_buffer().size
                record["sha256"].update(block.as_buffer())
            if completed:
                yield pa.RecordBatch.from_pylist(completed)
        if record:
            yield pa.RecordBatch.from_pylist([finalize_digest(record)])

    sorted_df = blocks_df.repartition("arquivo").sortWithinPartitions(
        "arquivo", "block"
    )
    return sorted_df.mapInArrow(
        hash_files, "arquivo STRING, linhas BIGINT, tamanho_bytes BIGINT, sha256 STRING"
    )
