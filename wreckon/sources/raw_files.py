"""Read text files as numbered lines. Large files are read in parallel splits."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from wreckon.functions.sql import aggregate, assign, project
from wreckon.operators.joins import LookupTable
from wreckon.sources import files, scratch

_SPLIT_KEYS = ("_file", "_split_start")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the undecoded lines at ``path`` as ``linha_origem``, ``arquivo`` and ``conteudo``.

    ``recebido_em`` holds the file's modification time.
    """
    lines_df = project(
        spark.read.text(files.require_path(spark, path)),
        arquivo="_metadata.file_path",
        conteudo="CAST(value AS BINARY)",
        recebido_em="_metadata.file_modification_time",
    )
    return number_in_file_order(lines_df, "linha_origem")


def find_skipped_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each file at ``path`` that :func:`read_lines` skips to the reason it is skipped."""
    scanned_paths = {_normalize_path(uri) for uri in spark.read.text(path).inputFiles()}
    return {
        entry.uri: "arquivo oculto ou em subpasta" if entry.size else "arquivo vazio"
        for entry in files.list_files(spark, path)
        if not (
            entry.size
            and _normalize_path(entry.uri) in scanned_paths
            or entry.uri.endswith("/_SUCCESS")
        )
    }


def number_in_file_order(scan_df: DataFrame, output_column: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file name and position in the file.

    Tasks read each split sequentially, so a per-split offset converts the task's row counter into
    a global row number. Rows are materialized once to keep the counters stable, and never shuffled.
    """
    indexed_df = scratch.materialize(
        assign(
            scan_df,
            _file="_metadata.file_path",
            _split_start="_metadata.file_block_start",
            _counter="monotonically_increasing_id()",
        )
    )
    splits_df = aggregate(
        indexed_df, _SPLIT_KEYS, size="count(*)", start="min(_counter)"
    )
    offset_sql = (
        f"sum(size) OVER (ORDER BY {', '.join(_SPLIT_KEYS)}) - size - start + 1"
    )
    with_offsets_df = LookupTable(
        project(splits_df, *_SPLIT_KEYS, _shift=offset_sql), _SPLIT_KEYS
    ).attach(indexed_df)
    return project(
        assign(with_offsets_df, **{output_column: "_counter + _shift"}),
        output_column,
        *scan_df.columns,
    )


def _normalize_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
