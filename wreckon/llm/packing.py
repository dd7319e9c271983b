"""Hierarchical bin packing of document pieces into training sequences.

Each partition packs its own pieces by best-fit decreasing and emits the nearly full bins, so most
tokens are never shuffled. Underfull bins are merged as in a tree reduction: each round hashes them
into as few groups of bounded size as possible and repacks each group, treating bins as items.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftleft, xxhash64
from pyspark.sql.types import StructType

from wreckon.functions.sql import aggregate
from wreckon.llm import arrays
from wreckon.llm.frames import prepare_workers, apply_with_isolated_columns
from wreckon.operators.joins import union_all
from wreckon.sources import scratch

_PLACEMENT_DDL = "sequence_id long, offset long, _is_full boolean"

# Bit offsets of the round and the partition or group in a sequence id. The low bits are a counter.
_ROUND_SHIFT, _GROUP_SHIFT = 58, 32
_LAST_ROUND = 31

# Stop repacking once a round reduces the number of underfull bins by less than this fraction.
_MIN_SAVING_RATIO = 0.01


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    min_fill_ratio: float = 0.995,
    group_size: int = 8192,
) -> DataFrame:
    """Append ``sequence_id`` and ``offset``, placing each row in a sequence of ``capacity`` tokens.

    The input needs a ``length`` column. Other columns pass through, except that existing output
    columns are replaced. Offsets in a sequence are contiguous from 0. Every row is placed,
    including duplicates, and ties are broken by input order. A null or negative length counts as
    zero, and a row longer than ``capacity`` gets its own sequence. Empty input yields no sequences.

    A bin is final once it reaches ``min_fill_ratio``. Each task holds about ``group_size`` rows at
    a time. Each round is written to shared storage, so a lost executor cannot change a placement.
    """
    prepare_workers(pieces.sparkSession)
    packer = _Packer(capacity, ceil(min_fill_ratio * capacity), group_size)
    return apply_with_isolated_columns(
        pieces, packer.place, "length", adds=("sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, concatenated ``ids`` and piece ``offsets``."""
    sorted_pieces_sql = "sort_array(collect_list(struct(offset, ids)))"
    return aggregate(
        packed_df,
        ["sequence_id"],
        length="sum(length)",
        ids=f"aggregate({sorted_pieces_sql}.ids, X'', (joined, piece) -> concat(joined, piece))",
        offsets=f"{sorted_pieces_sql}.offset",
    )


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items largest first into the fullest bin they fit in."""
    bins = np.empty(len(sizes), np.int64)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    bin_counter = count()
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            free_space, bin_id = capacity, next(bin_counter)
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
        bins[item] = bin_id
    return bins


@dataclass(frozen=True)
class _Packer:
    capacity: int
    full: int
    group_size: int

    def place(self, pieces: DataFrame) -> DataFrame:
        schema = StructType(
            [*pieces.schema, *StructType.fromDDL(_PLACEMENT_DDL)]
        ).toNullable()
        packed_df = scratch.materialize(pieces.mapInArrow(self._pack_partition, schema))
        full_dfs = []
        num_rows, num_bins = _count_underfull(packed_df)
        for round_number in range(1, _LAST_ROUND + 1):
            if num_bins < 2:
                break
            num_groups = ceil(num_rows / self.group_size)
            group_id = pmod(xxhash64("sequence_id"), lit(num_groups))
            first_id = shiftleft(group_id, _GROUP_SHIFT) + (
                round_number << _ROUND_SHIFT
            )
            underfull_groups = (
                packed_df.filter("NOT _is_full")
                .withColumn("_group", first_id)
                .groupBy("_group")
            )
            full_dfs.append(packed_df.filter("_is_full"))
            packed_df = scratch.materialize(
                underfull_groups.applyInArrow(lambda table: self._merge(table), schema)
            )
            if num_groups == 1:
                break
            prev_num_bins, (num_rows, num_bins) = num_bins, _count_underfull(packed_df)
            if num_bins > (1 - _MIN_SAVING_RATIO) * prev_num_bins:
                break
        return union_all(*full_dfs, packed_df)

    def _pack_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _GROUP_SHIFT
        for table in self._windows(batches):
            bins = best_fit_decreasing(_get_lengths(table), self.capacity)
            yield from self._placed(table, bins, first_id).to_batches(max_chunksize=512)
            first_id += int(bins.max()) + 1

    def _merge(self, table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        lengths = _get_lengths(table)
        source_bins = (
            np.cumsum(arrays.mark_run_starts(table["sequence_id"].to_numpy())) - 1
        )
        bins = best_fit_decreasing(
            _compute_bin_loads(source_bins, lengths), self.capacity
        )[source_bins]
        payload = table.drop_columns(["sequence_id", "offset", "_is_full", "_group"])
        return self._placed(
            payload, self._loosened(bins, lengths), table["_group"][0].as_py()
        )

    def _loosened(self, bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Repack the individual pieces of underfull bins if that reduces the bin count.

        This is needed because two bins that are more than half full cannot be merged whole.
        """
        is_underfull = _compute_bin_loads(bins, lengths)[bins] < self.full
        repacked_bins = best_fit_decreasing(lengths[is_underfull], self.capacity)
        if len(np.unique(repacked_bins)) < len(np.unique(bins[is_underfull])):
            bins[is_underfull] = bins.max() + 1 + repacked_bins
        return bins

    def _windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, rows_needed = [], self.group_size
        for batch in batches:
            while len(batch):
                buffer.append(batch[:rows_needed])
                batch = batch[len(buffer[-1]) :]
                rows_needed = rows_needed - len(buffer[-1])
                if not rows_needed:
                    yield pa.Table.from_batches(buffer)
                    buffer, rows_needed = [], self.group_size
        if buffer:
            yield pa.Table.from_batches(buffer)

    def _placed(self, table: pa.Table, bins: np.ndarray, first_id: int) -> pa.Table:
        lengths = _get_lengths(table)
        loads = _compute_bin_loads(bins, lengths)
        order = np.argsort(bins, kind="stable")
        starts = np.empty(len(table), np.int64)
        starts[order] = arrays.sizes_to_offsets(lengths[order])[:-1]
        return (
            table.append_column("sequence_id", pa.array(first_id + bins))
            .append_column(
                "offset", pa.array(starts - arrays.sizes_to_offsets(loads)[bins])
            )
            .append_column("_is_full", pa.array(loads[bins] >= self.full))
        )


def _get_lengths(table: pa.Table) -> np.ndarray:
    return table["length"].cast(pa.int64()).fill_null(0).to_numpy().clip(min=0)


def _compute_bin_loads(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.bincount(bins, lengths).astype(np.int64)


def _count_underfull(packed_df: DataFrame) -> tuple[int, int]:
    """Return ``(row count, bin count)`` for the underfull bins."""
    return (
        packed_df.filter("NOT _is_full")
        .selectExpr("count(*)", "count_if(offset = 0)")
        .first()
    )
