"""Ranking and top-k operators that avoid processing an entire group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, get, length

from wreckon.functions.sql import aggregate, assign, constant, project, quoted
from wreckon.session import get_shuffle_partitions
from wreckon.sources import scratch

_SLICES_PER_PARTITION = 4
_HISTOGRAM_BINS = 4096

# Zero-based row index within a partition. The mask drops the upper bits (the partition ID).
INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1}L)"


def id_sort_keys(*id_columns: str) -> list[Column]:
    """Return sort keys that order digit strings of any length numerically: by length, then text."""
    return [key for name in id_columns for key in (length(name), col(name))]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a one-based ``rank`` and the full ``group_size``.

    ``order_by`` holds sort expressions such as ``"frequencia DESC"``, which must uniquely order the
    rows of a group. Groups are salted into slices that are counted and limited to ``k`` rows
    independently, so the input is read once and only each slice's top rows reach the final task.
    """
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    partition_sql = ", ".join(map(quoted, keys))
    order_sql = ", ".join(order_by)
    sort_columns = ", ".join(sort_expr.split()[0] for sort_expr in order_by)
    candidates_df = assign(
        assign(df, _slice=f"pmod(xxhash64({sort_columns}), {num_slices})"),
        _slice_rank=f"row_number() OVER (PARTITION BY {partition_sql}, _slice ORDER BY {order_sql})",
        _slice_size=f"count(*) OVER (PARTITION BY {partition_sql}, _slice)",
    ).filter(f"_slice_rank <= {k}")
    return project(
        candidates_df,
        *df.columns,
        rank=f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY {order_sql})",
        group_size=f"sum(IF(_slice_rank = 1, _slice_size, 0)) OVER (PARTITION BY {partition_sql})",
    ).filter(f"rank <= {k}")


def with_global_row_number(sorted_df: DataFrame) -> DataFrame:
    """Add ``position``, a consecutive one-based row number, to a sorted DataFrame.

    The sort is checkpointed, so all readers see the same range partitions. Only one count per
    partition is collected to the driver.
    """
    indexed_df = assign(
        sorted_df, _range="spark_partition_id()", _index=INDEX_IN_PARTITION
    )
    indexed_df = scratch.checkpoint(indexed_df)
    partition_sizes = dict(aggregate(indexed_df, ["_range"], size="count(*)").collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = list(
        accumulate(
            (partition_sizes.get(partition_id, 0) for partition_id in partition_ids),
            initial=0,
        )
    )
    offset = get(constant(offsets, "ARRAY<BIGINT>"), "_range")
    with_offset_df = indexed_df.withColumn("_offset", offset)
    return project(with_offset_df, *sorted_df.columns, position="_offset + _index + 1")


def with_shuffled_rank(df: DataFrame, stratum: str, key: str, seed: int) -> DataFrame:
    """Add a zero-based pseudo-random ``rank`` within each stratum, along with ``stratum_size``.

    Rows are ordered by a seeded hash of ``key``, so ranks do not depend on partitioning. The
    hash's leading bits split each stratum into uniform, ordered buckets that are ranked in parallel.
    ``stratum`` must have a small, fixed set of values: one offset per stratum and bucket is broadcast.
    """
    bucket_bits = (
        _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    stratum_sql = quoted(stratum)
    hash_sql = f"xxhash64({seed}L, {quoted(key)})"
    bucketed_df = assign(
        df, _draw=hash_sql, _bucket=f"shiftright({hash_sql}, {64 - bucket_bits})"
    )
    offsets_df = project(
        aggregate(bucketed_df, [stratum, "_bucket"], _size="count(*)"),
        stratum,
        "_bucket",
        _offset=f"sum(_size) OVER (PARTITION BY {stratum_sql} ORDER BY _bucket) - _size",
        stratum_size=f"sum(_size) OVER (PARTITION BY {stratum_sql})",
    )
    bucket_rank_sql = f"row_number() OVER (PARTITION BY {stratum_sql}, _bucket ORDER BY _draw, {quoted(key)})"
    ranked_df = assign(bucketed_df, _place=bucket_rank_sql).join(
        broadcast(offsets_df), [stratum, "_bucket"]
    )
    return project(ranked_df, *df.columns, "stratum_size", rank="_offset + _place - 1")


def first_n(df: DataFrame, order_column: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest ``order_column``, which must hold unique integers.

    Successive histograms of that column narrow down the n-th value, which is then used as a scan
    filter. The rows are never sorted, and ``n`` may be as large as the table.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    column = quoted(order_column)
    low, high, row_count = df.selectExpr(
        f"min({column})", f"max({column})", "count(*)"
    ).first()
    if row_count <= n:
        return df
    while low < high:
        shift = ((high - low) // _HISTOGRAM_BINS).bit_length()
        in_range_df = df.filter(f"{column} BETWEEN {low} AND {high}")
        bins_df = project(
            in_range_df, bin=f"shiftright(CAST({column} AS BIGINT), {shift})"
        )
        for bin_id, bin_size in sorted(
            aggregate(bins_df, ["bin"], size="count(*)").collect()
        ):
            if bin_size >= n:
                break
            n -= bin_size
        low = max(low, bin_id << shift)
        high = min(high, ((bin_id + 1) << shift) - 1)
        if bin_size == n:
            break
    return df.filter(f"{column} <= {high}")
