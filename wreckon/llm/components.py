"""Distributed connected components, for graphs that need not fit on a single machine."""

import numpy as np
from pyspark.sql import DataFrame

from wreckon.functions.sql import aggregate, assign, project
from wreckon.session import get_shuffle_partitions
from wreckon.sources import scratch


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two long columns. Each iteration attaches every node to its smallest neighbor's
    smallest neighbor and rewires its other neighbors to that node (Liu and Tarjan, 2019). This
    halves path lengths and never increases the edge count. Each iteration is materialized to
    shared storage.
    """
    edges = project(edges.toDF("a", "b"), node="greatest(a, b)", other="least(a, b)")
    edges = scratch.materialize(edges.filter("node <> other").distinct())
    while True:
        parents = aggregate(edges, ["node"], parent="min(other)")
        other_parents = project(parents, other="node", beyond="parent")
        joined = salted_join(
            edges.join(parents, "node"), other_parents, "other", spread_by="node"
        )
        joined = assign(
            joined,
            beyond="coalesce(beyond, other)",
            moved="IF(other = parent, node, parent)",
        )
        rewired = project(
            joined.filter("moved <> beyond"),
            node="greatest(moved, beyond)",
            other="least(moved, beyond)",
            changed="moved <> node OR beyond <> other",
        )
        edges = scratch.materialize(
            aggregate(rewired, ["node", "other"], changed="any(changed)")
        )
        if edges.filter("changed").isEmpty():
            return project(edges, "node", root="other")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a narrow ``df`` to a lookup table with one row per ``key``, salting against skew.

    The salt is derived from the ``spread_by`` expression. Each distinct (key, salt) pair is looked
    up once and joined back on both columns, which spreads a hot key across tasks.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = assign(df, _salt=f"pmod(xxhash64({spread_by}), {num_salts})")
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def merge_locally(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find in place; ``roots[n]`` is the smallest node connected to ``n``."""
    while len(left):
        low = np.minimum(roots[left], roots[right])
        high = np.maximum(roots[left], roots[right])
        np.minimum.at(roots, high, low)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
        unmerged = roots[left] != roots[right]
        left, right = left[unmerged], right[unmerged]
