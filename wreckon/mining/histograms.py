"""Executor-side tree traversal: route rows to leaves and count them by node and category.

Each task receives Arrow batches of profiles: a fold, one count per class, and one column per
feature. It emits partial counts, which Spark then aggregates.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 32 * 1024 * 1024


class Forest(NamedTuple):
    """Trees stored as parallel lists indexed by node id. A leaf's child ids both point to itself."""

    inputs: Sequence[str]
    classes: Sequence[str]
    depth: int
    tested_input: Sequence[int]
    tested_category: Sequence[str | None]
    if_equal: Sequence[int]
    if_other: Sequence[int]


class TreeTraversal(NamedTuple):
    """The root node id of a tree and the folds whose rows are routed through it."""

    root: int
    folds: Sequence[int]


def count_categories(
    forest: Forest,
    walks: Sequence[TreeTraversal],
    nodes: Sequence[int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield class counts by ``node``, ``input`` and ``category`` for rows that reach ``nodes``."""
    for chunk in _iter_chunks(forest, batches):
        row_indices, leaf_ids = chunk.descend(walks)
        mask = np.isin(leaf_ids, nodes)
        row_indices = row_indices[mask]
        leaf_ids = leaf_ids[mask]
        for index, categories in enumerate(chunk.categories):
            keys, sums = chunk.sum_by(
                row_indices,
                leaf_ids * len(categories) + chunk.codes[index, row_indices],
            )
            yield pa.record_batch(
                {
                    "node": keys // len(categories),
                    "input": np.full(len(keys), index),
                    "category": categories.take(keys % len(categories)),
                    **sums,
                }
            )


def count_leaves(
    forest: Forest, walks: Sequence[TreeTraversal], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield class counts grouped by the leaf ``node`` that each row reaches."""
    for chunk in _iter_chunks(forest, batches):
        leaf_ids, sums = chunk.sum_by(*chunk.descend(walks))
        yield pa.record_batch({"node": leaf_ids, **sums})


class _Chunk:
    """A size-bounded chunk of profiles, with each feature dictionary-encoded within the chunk."""

    def __init__(self, forest: Forest, batches: Sequence[pa.RecordBatch]):
        batch = pa.concat_batches(batches)
        encoded = [batch[name].dictionary_encode() for name in forest.inputs]
        self.forest = forest
        self.folds = batch["fold"].to_numpy()
        self.counts = {name: batch[name].to_numpy() for name in forest.classes}
        self.categories = [column.dictionary for column in encoded]
        self.codes = np.stack([column.indices.to_numpy() for column in encoded])

    def descend(self, walks: Sequence[TreeTraversal]) -> tuple[np.ndarray, np.ndarray]:
        """Route each traversal's rows through its tree and return their indices and leaf ids."""
        forest = self.forest
        rows_per_tree = [
            np.flatnonzero(np.isin(self.folds, traversal.folds)) for traversal in walks
        ]
        row_indices = np.concatenate(rows_per_tree)
        node_ids = np.repeat(
            [traversal.root for traversal in walks],
            [len(group) for group in rows_per_tree],
        )

        split_features = np.array(forest.tested_input)
        if_equal = np.array(forest.if_equal)
        if_other = np.array(forest.if_other)
        split_categories = pa.array(forest.tested_category, self.categories[0].type)
        local_codes = np.stack(
            [
                pc.index_in(split_categories, dictionary).fill_null(-1)
                for dictionary in self.categories
            ]
        )
        split_codes = local_codes[split_features, np.arange(len(split_features))]
        for _ in range(forest.depth):
            node_ids = np.where(
                self.codes[split_features[node_ids], row_indices]
                == split_codes[node_ids],
                if_equal[node_ids],
                if_other[node_ids],
            )
        return row_indices, node_ids

    def sum_by(
        self, row_indices: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Group the given rows by ``keys`` and return the distinct keys and summed class counts."""
        groups = pa.array(keys).dictionary_encode()
        group_ids = groups.indices.to_numpy()
        sums = {
            name: np.bincount(group_ids, weights=counts[row_indices]).astype(np.int64)
            for name, counts in self.counts.items()
        }
        return groups.dictionary.to_numpy(), sums


def _iter_chunks(forest: Forest, batches: Iterable[pa.RecordBatch]) -> Iterator[_Chunk]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield _Chunk(forest, buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _Chunk(forest, buffer)
