"""Hamming distance self-join that emits spanning edges for each connected component of fingerprints.

Each fingerprint is indexed in one bucket per part of a :class:`ProbePlan` and probes the buckets
within its own thresholds. Oversized buckets are recursively split on their unmasked bits using the
pigeonhole principle, which bounds the comparisons per row without losing any matches. Each task
returns a spanning forest of its verified matches rather than all pairs.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wreckon.functions.sql import aggregate
from wreckon.llm import arrays
from wreckon.llm.components import merge_locally
from wreckon.llm.frames import map_batches
from wreckon.llm.pigeonhole import BITS, ProbePlan, enumerate_flip_masks, build_bitmask
from wreckon.operators.joins import LookupTable, union_all
from wreckon.sources import scratch

# A bucket is identified by a bitmask (``mask``) and the value of the masked bits (``key``).
_ENTRY_DDL = "mask long, key long, fingerprint long, resides boolean, probes boolean"
_BUCKET_KEYS = ["mask", "key"]

_PAIRS_PER_STEP = 2**20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return spanning edges ``(a, b)`` for a single-column DataFrame of distinct fingerprints.

    The input is scanned three times. Buckets with more than ``max_bucket_size`` entries are split;
    this setting only affects performance.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"distance must be from 0 to {BITS - 1}")
    plan = ProbePlan.fit(fingerprints, max_distance)
    entries = map_batches(
        fingerprints, lambda batches: _build_bucket_entries(batches, plan), _ENTRY_DDL
    )
    finalized_dfs = []
    while True:
        entries = scratch.materialize(entries)
        has_pairs = "any(resides) AND any(probes)"
        bucket_stats = aggregate(
            entries, _BUCKET_KEYS, size="count(*)", has_pairs=has_pairs
        )
        can_split = f"{BITS} - bit_count(mask) > greatest({max_distance}, log2({max_bucket_size}))"
        oversized = LookupTable(
            bucket_stats.filter(f"size > {max_bucket_size} AND {can_split}"),
            _BUCKET_KEYS,
        )
        if oversized.table.isEmpty():
            break
        finalized_dfs.append(oversized.excluding(entries))
        to_split = (
            oversized.attach(entries).filter("has_pairs").select(*entries.columns)
        )
        entries = map_batches(
            to_split, lambda batches: _split_buckets(batches, max_distance), _ENTRY_DDL
        )
    partitioned_df = union_all(*finalized_dfs, entries).repartition(*_BUCKET_KEYS)
    sorted_df = partitioned_df.sortWithinPartitions(*_BUCKET_KEYS, "fingerprint")
    return map_batches(
        sorted_df,
        lambda batches: _verify_candidates(batches, max_distance),
        "a long, b long",
    )


def _build_bucket_entries(
    batches: Iterator[pa.RecordBatch], plan: ProbePlan
) -> Iterator[list]:
    for batch in batches:
        fingerprints = batch.column(0).to_numpy()
        for bits, thresholds in zip(plan.parts, plan.thresholds(fingerprints)):
            mask = build_bitmask(bits)
            yield _broadcast_to_columns(
                mask, fingerprints & mask, fingerprints, True, thresholds >= 0
            )
            for threshold in np.unique(thresholds[thresholds > 0]):
                queries = fingerprints[thresholds == threshold]
                for flip_mask in enumerate_flip_masks(bits, threshold):
                    yield _broadcast_to_columns(
                        mask, queries & mask ^ flip_mask, queries, False, True
                    )


def _split_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[list]:
    """Split each bucket by partitioning its unmasked bits into ``max_distance + 1`` parts.

    Any two fingerprints within ``max_distance`` match exactly on at least one part.
    """
    for batch in batches:
        for mask in batch["mask"].unique().to_pylist():
            rows = batch.filter(batch["mask"].to_numpy() == mask)
            _, keys, fingerprints, is_indexed, is_probe = map(np.asarray, rows.columns)
            for part_mask in _partition_unmasked_bits(mask, max_distance + 1):
                extended_keys = keys | fingerprints & part_mask
                yield _broadcast_to_columns(
                    mask | part_mask, extended_keys, fingerprints, is_indexed, is_probe
                )


@cache
def _partition_unmasked_bits(mask: int, count: int) -> list[int]:
    unmasked_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [build_bitmask(unmasked_bits[offset::count]) for offset in range(count)]


def _broadcast_to_columns(*values) -> list[np.ndarray]:
    return [np.ascontiguousarray(column) for column in np.broadcast_arrays(*values)]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[list]:
    """Compare each probe with the smaller fingerprints indexed in its bucket and yield spanning edges.

    Pairs with a larger fingerprint are covered by that fingerprint's own probes.
    """
    for table in arrays.rebatch_by_group(batches, *_BUCKET_KEYS):
        masks, keys, fingerprints, is_indexed, is_probe = map(np.asarray, table.columns)
        values, node_ids = np.unique(fingerprints, return_inverse=True)
        indexed_ids = node_ids[is_indexed]
        indexed_offsets = np.cumsum(is_indexed) - is_indexed
        is_bucket_start = arrays.mark_run_starts(masks, keys)
        bucket_starts = np.maximum.accumulate(indexed_offsets * is_bucket_start)
        candidate_counts = (indexed_offsets - bucket_starts) * is_probe
        roots = np.arange(len(values))
        for chunk in arrays.chunk_by_size(candidate_counts, _PAIRS_PER_STEP):
            row_idx, offsets = arrays.expand_runs(candidate_counts[chunk])
            left = node_ids[chunk][row_idx]
            right = indexed_ids[bucket_starts[chunk][row_idx] + offsets]
            is_match = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= max_distance
            )
            merge_locally(roots, left[is_match], right[is_match])
        is_merged = roots != np.arange(len(values))
        yield [values[is_merged], values[roots[is_merged]]]
