"""Read and write Parquet tables, the interchange format between jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wreckon.errors import InputError
from wreckon.functions.sql import project
from wreckon.session import run_concurrently
from wreckon.sources import files


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, raising :class:`InputError` if it does not exist."""
    return spark.read.parquet(files.require_path(spark, path))


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is Parquet rather than text, based on file extensions."""
    return path.rstrip("/").endswith(".parquet") or files.exists(
        spark, f"{path}/*.parquet"
    )


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the table at ``path`` with ``frame`` and return a scan of the written data."""
    writer = frame.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return project(written_df, *frame.columns) if partition_by else written_df


def write_tables(folder: str, /, **frames: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to ``folder/<name>``."""
    spark = next(iter(frames.values())).sparkSession
    write_tasks = (
        partial(write_table, frame, f"{folder}/{name}")
        for name, frame in frames.items()
    )
    return dict(zip(frames, run_concurrently(spark, *write_tasks)))


def collect_records(report: DataFrame, by: str | None = None) -> list[dict]:
    """Collect a small, fixed-size report as dictionaries, optionally sorted by a column."""
    rows = [row.asDict(recursive=True) for row in report.collect()]
    return sorted(rows, key=itemgetter(by)) if by else rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, which avoids starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def require_columns(frame: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise :class:`InputError` if ``frame`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in frame.columns]
    if missing:
        raise InputError(f"{description} lacks columns: {', '.join(missing)}")
