"""Exact k-nearest-neighbour search by cosine similarity, implemented as a block matrix join.

Vectors are normalised, quantised to int8 and packed into blocks. Multiplying a query block by a
candidate block estimates every similarity in that tile, and the quantisation errors bound each
estimate's error. Only pairs whose upper bound reaches the query's k-th lower bound are rescored in
double precision, and heaps track the top k. No true neighbour can be pruned, so recall is 1.

Candidate blocks are materialised once and not shuffled again. Query blocks are broadcast in waves
(batches of bounded size), and only each task's top k results per query are shuffled.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wreckon.functions.sql import aggregate, assign, project
from wreckon.llm import arrays
from wreckon.llm.frames import map_batches, prepare_workers
from wreckon.session import run_concurrently
from wreckon.sources import scratch
from wreckon.sources.tables import write_table

_IS_VALID_VECTOR = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
    " AND forall(embedding, x -> abs(x) < double('infinity'))"
)
_BLOCK_DDL = (
    "block long, ids binary, codes binary, scales binary, errors binary, vectors binary"
)
_NEIGHBOURS_DDL = "query_id long, rank int, vec_id long, score double"

# Sums of int8 products are exact in float32, where BLAS is fast, up to this many dimensions.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2
_ROUNDING_TOLERANCE = 1e-5
_NO_LOWER_BOUND = -2.0
_VALUES_PER_RESCORE_BATCH = 2**20


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_rows: int = 1024,
    wave_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Self-matches are
    excluded, ties go to the smaller id, and all candidates are returned if there are fewer than
    ``k``. Rows are dropped if the id is null or the vector is null, empty, all zeros or contains a
    null or non-finite component. Only vectors of the same dimension are compared. Rows are
    deduplicated by id, keeping the smallest vector.

    Each block holds about ``block_rows`` vectors. Each broadcast holds as many query blocks as fit
    in ``wave_bytes``, with a minimum of one. Neither setting affects the result.
    """
    spark = queries.sparkSession
    prepare_workers(spark)
    query_blocks, candidate_blocks = run_concurrently(
        spark,
        lambda: _build_vector_blocks(queries, block_rows),
        lambda: _build_vector_blocks(candidates, block_rows, k + 1),
    )
    last_block, max_block_bytes = (
        aggregate(
            query_blocks,
            ["block"],
            size="sum(length(concat(ids, codes, scales, errors, vectors)))",
        )
        .selectExpr("coalesce(max(block), 0)", "coalesce(max(size), 1)")
        .first()
    )
    batch_size = max(wave_bytes // max_block_bytes, 1)
    output_dir = scratch.new_scratch_path(spark, "neighbours")
    for start in range(0, last_block + 1, batch_size):
        query_batch = query_blocks.filter(
            f"block >= {start} AND block < {start + batch_size}"
        ).toArrow()
        query_broadcast = spark.sparkContext.broadcast(
            list(_Block.unpack(query_batch.to_batches()))
        )
        write_table(
            _search_query_batch(query_broadcast, candidate_blocks, k),
            f"{output_dir}/{start}",
        )
        query_broadcast.destroy()
    return spark.read.schema(_NEIGHBOURS_DDL).parquet(f"{output_dir}/*")


def _search_query_batch(
    query_broadcast: Broadcast, candidate_blocks: DataFrame, k: int
) -> DataFrame:
    local_top_k_df = map_batches(
        candidate_blocks,
        lambda batches: _compute_local_top_k(
            query_broadcast.value, _Block.unpack(batches), k
        ),
        "query_id long, scores array<double>, ids array<long>",
    )
    sorted_df = local_top_k_df.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(
        sorted_df, lambda batches: _merge_top_k(batches, k), _NEIGHBOURS_DDL
    )


def _build_vector_blocks(
    df: DataFrame, block_rows: int, max_copies: int | None = None
) -> DataFrame:
    """Hash vectors by id into quantised blocks, each with at most ``max_copies`` of any vector.

    Ties go to the smaller id, so later copies can never appear in the results.
    """
    num_blocks = max(ceil(df.count() / block_rows), 1)
    element_type = (
        "float" if df.select("embedding").dtypes[0][1] == "array<float>" else "double"
    )
    df = project(
        df,
        vec_id="bigint(vec_id)",
        embedding=f"CAST(embedding AS ARRAY<{element_type}>)",
    )
    df = aggregate(df.filter(_IS_VALID_VECTOR), ["vec_id"], embedding="min(embedding)")

    def pack_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        vectors = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        selection = (
            slice(None)
            if max_copies is None
            else _limit_duplicates(vectors, max_copies)
        )
        fields = vars(
            _Block.quantise(table["vec_id"].to_numpy()[selection], vectors[selection])
        )
        return pa.table(
            {"block": [key[0]]} | {name: [x.tobytes()] for name, x in fields.items()}
        )

    df = assign(
        df, block=f"pmod(xxhash64(vec_id), {num_blocks})", width="size(embedding)"
    )
    return scratch.materialize(
        df.groupBy("block", "width").applyInArrow(pack_block, _BLOCK_DDL)
    )


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    _, group_ids, counts = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    return np.argsort(group_ids, kind="stable")[
        arrays.expand_runs(counts)[1] < max_copies
    ]


@dataclass(frozen=True)
class _Block:
    """Quantised block: ``scales * codes`` approximates unit vectors with residual norms ``errors``."""

    ids: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    vectors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> "_Block":
        rescaled, norms = _rescale_to_float64(vectors)
        unit_vectors = rescaled / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = (
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
            + _ROUNDING_TOLERANCE
        )
        return cls(ids, codes, scales, errors.astype(np.float32), vectors)

    @classmethod
    def unpack(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["_Block"]:
        for row in (
            packed.as_py() for batch in batches for packed in batch.to_struct_array()
        ):
            ids = np.frombuffer(row["ids"], np.int64)
            vector_dtype = f"f{len(row['vectors']) // len(row['codes'])}"
            yield cls(
                ids,
                np.frombuffer(row["codes"], np.int8).reshape(len(ids), -1),
                np.frombuffer(row["scales"], np.float32),
                np.frombuffer(row["errors"], np.float32),
                np.frombuffer(row["vectors"], vector_dtype).reshape(len(ids), -1),
            )


def _rescale_to_float64(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled by a power of two to avoid overflow."""
    rescaled = vectors.astype(np.float64)
    rescaled = np.ldexp(
        rescaled, -np.frexp(np.abs(rescaled).max(axis=1, keepdims=True))[1]
    )
    return rescaled, np.sqrt((rescaled * rescaled).sum(axis=1))


def _compute_local_top_k(
    query_blocks: list[_Block], candidate_blocks: Iterable[_Block], k: int
) -> Iterator[list]:
    """Yield each query's top ``k`` in this partition, using its current heap to prune later tiles."""
    heaps_by_block = [[[] for _ in queries.ids] for queries in query_blocks]
    for candidates in candidate_blocks:
        for queries, heaps in zip(query_blocks, heaps_by_block):
            if candidates.codes.shape[1] == queries.codes.shape[1]:
                lower_bounds = np.array(
                    [
                        heap[0][0] if len(heap) == k else _NO_LOWER_BOUND
                        for heap in heaps
                    ]
                )
                rows, columns = _prune_candidates(queries, candidates, lower_bounds, k)
                for row, entry in _rescore_top_k(queries, candidates, rows, columns, k):
                    _push_top_k(heaps[row], entry, k)
    for queries, heaps in zip(query_blocks, heaps_by_block):
        scores = [[score for score, _ in heap] for heap in heaps]
        if any(scores):
            yield [
                queries.ids,
                scores,
                [[-negated_id for _, negated_id in heap] for heap in heaps],
            ]


def _prune_candidates(
    queries: _Block, candidates: _Block, lower_bounds: np.ndarray, k: int
) -> tuple:
    """Return the row and column indices of pairs that could be in their query's top ``k``."""
    exact_dtype = (
        np.float32
        if candidates.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS
        else np.float64
    )
    estimates = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimates *= np.outer(queries.scales, candidates.scales)
    estimates[queries.ids[:, None] == candidates.ids] = -np.inf
    error_bounds = np.outer(1 + queries.errors, 1 + candidates.errors) - 1
    if len(candidates.ids) >= k and lower_bounds.min() == _NO_LOWER_BOUND:
        lower_bounds = np.maximum(
            lower_bounds, np.partition(estimates - error_bounds, -k, axis=1)[:, -k]
        )
    return np.nonzero(estimates + error_bounds >= lower_bounds[:, None])


def _rescore_top_k(
    queries: _Block, candidates: _Block, rows: np.ndarray, columns: np.ndarray, k: int
):
    """Rescore pairs in float64 and return each query's top ``k`` as ``(row, heap entry)``."""
    (left, left_norms), (right, right_norms) = _rescale_to_float64(
        queries.vectors
    ), _rescale_to_float64(candidates.vectors)
    scores, batch_size = np.empty(len(rows)), ceil(
        _VALUES_PER_RESCORE_BATCH / left.shape[1]
    )
    for start in range(0, len(rows), batch_size):
        batch_slice = slice(start, start + batch_size)
        scores[batch_slice] = (
            left[rows[batch_slice]] * right[columns[batch_slice]]
        ).sum(axis=1)
    scores /= left_norms[rows] * right_norms[columns]
    ids = candidates.ids[columns]
    top_indices = np.lexsort((ids, -scores, rows))[
        arrays.expand_runs(np.bincount(rows))[1] < k
    ]
    entries = (
        (score, -vec_id)
        for score, vec_id in zip(
            scores[top_indices].tolist(), ids[top_indices].tolist()
        )
    )
    return zip(rows[top_indices].tolist(), entries)


def _push_top_k(heap: list, entry: tuple[float, int], k: int) -> None:
    """Push a ``(score, negated id)`` entry onto a min-heap that keeps the ``k`` largest entries."""
    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Iterator[list]]:
    def iter_ranked_rows() -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, partial_results in groupby(rows, itemgetter("query_id")):
            heap = []
            for result in partial_results:
                for score, vec_id in zip(result["scores"], result["ids"]):
                    _push_top_k(heap, (score, -vec_id), k)
            for rank, (score, negated_id) in enumerate(sorted(heap, reverse=True), 1):
                yield query_id, rank, -negated_id, score

    return (map(list, zip(*rows)) for rows in batched(iter_ranked_rows(), 10_000))
