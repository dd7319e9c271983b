"""Helpers for running vectorized kernels on DataFrames and avoiding column name collisions."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    expr,
    inline,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wreckon.functions.sql import aggregate, quoted
from wreckon.llm.arrays import SLICE_SIZE, release_freed_memory, iter_slices
from wreckon.sources import files, scratch

TEXT = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_DEPLOYED_APP_IDS: set[str] = set()
_DEPLOY_LOCK = threading.Lock()


def append_computed_columns(
    df: DataFrame,
    kernel: Callable[[pa.Array], Sequence],
    ddl: str,
    input_expr: str = TEXT,
) -> DataFrame:
    """Append the columns in ``ddl``, computed by ``kernel`` from bounded slices of ``input_expr``.

    Only ``input_expr`` is sent to Python. The results are expanded with a generator expression, so
    that a downstream filter on them does not make the optimizer evaluate the kernel twice.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch):
                yield pa.record_batch(
                    list(kernel(values)), schema=arrow_schema
                ).to_struct_array()
            release_freed_memory()

    results = inline(array(arrow_udf(run_kernel, schema)(expr(input_expr))))
    return df.select(*columns_except(df, *schema.names), results)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    ddl: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields batches of the columns in ``ddl``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(map_partition, ddl)


def sum_batch_counts(
    df: DataFrame, count_fn: Callable[[pa.Array], np.ndarray], num_bins: int
) -> np.ndarray:
    """Sum ``count_fn`` over all batches of a single-column DataFrame into ``num_bins`` counts."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        total = np.zeros(num_bins, np.int64)
        for batch in batches:
            total += count_fn(batch.column(0))
        yield np.flatnonzero(total), total[total != 0]

    partial_counts = map_batches(df, sum_partition, "cell int, n long")
    sums = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(num_bins, np.int64)
    total[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return total


def hash_sample(
    input_df: DataFrame, key: str, size: int, **aggregations: str
) -> DataFrame:
    """Sample the ``size`` distinct ``key`` values with the smallest hashes, with ``aggregations``.

    Hashes far above the expected cutoff are filtered out during the scan, so few rows are sorted.
    """
    (num_distinct,) = input_df.agg(approx_count_distinct(key)).first()
    max_hash = min(2**64 * (2 * size + 100) // max(num_distinct, 1), 2**64 - 1) - 2**63
    candidates = aggregate(
        input_df.where(xxhash64(key) <= max_hash), [key], **aggregations
    )
    return scratch.materialize(candidates.orderBy(xxhash64(key), key).limit(size))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return the columns whose lowercased names are not in ``names``, since Spark ignores case."""
    return [col(quoted(name)) for name in df.columns if name.lower() not in names]


def apply_with_isolated_columns(
    df: DataFrame,
    func: Callable[[DataFrame], DataFrame],
    *visible: str,
    adds: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` with all but the ``visible`` columns aliased, to avoid name collisions.

    Returns the input columns that ``func`` retains, followed by the columns in ``adds``, which
    replace input columns of the same name.
    """
    names = {
        name.lower() if name.lower() in visible else f"_column_{index}": name
        for index, name in enumerate(df.columns)
    }
    result = func(
        df.toDF(*names).drop(*(key for key in names if names[key].lower() in adds))
    )
    restored_cols = (
        col(key).alias(name) for key, name in names.items() if key in result.columns
    )
    return result.select(*restored_cols, *adds)


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on all executors and limit the Arrow batch size.

    Several copies of each batch are held off-heap, so the 64 MB default is lowered unless the
    session sets it explicitly.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * SLICE_SIZE))
    with _DEPLOY_LOCK:
        if spark.sparkContext.applicationId in _DEPLOYED_APP_IDS:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(package_files("wreckon"), "wreckon"):
                archive.writestr(name, source)
        path = f"{scratch.new_scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.matching(spark, path)[0])
        _DEPLOYED_APP_IDS.add(spark.sparkContext.applicationId)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
