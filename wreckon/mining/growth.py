"""Train Gini decision trees with one Spark aggregation per level.

MLlib's tree is not used because it merges sibling leaves that predict the same class, which hides
splits from the rules and feature importances, and because it would need a separate fit for every
fold and depth. Here the trees of all folds are trained in the same passes, and shallower trees are
obtained by truncating the deepest one. Only the best split of each node is collected.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr, get

from wreckon.functions.sql import aggregate, assign, compute_once, constant
from wreckon.mining.examples import CLASS_COUNTS, CLASS_COUNTS_DDL, CLASS_SUMS
from wreckon.mining.histograms import (
    Forest,
    TreeTraversal,
    count_categories,
    count_leaves,
)
from wreckon.mining.tree import ROOT, TOLERANCE, Node, Tree
from wreckon.schema import CLASSES
from wreckon.sources import scratch
from wreckon.sources.tables import create_small_dataframe

MIN_LEAF = 50

_HISTOGRAM_DDL = f"node BIGINT, input BIGINT, category STRING, {CLASS_COUNTS_DDL}"
_PARENTS_DDL = "ARRAY<STRUCT<counts ARRAY<BIGINT>, weights ARRAY<DOUBLE>>>"
_PREDICTIONS_DDL = "node BIGINT, dobra INT, profundidade INT, prevista STRING"


class Profiles:
    """Class counts per fold and distinct feature combination, checkpointed across the cluster.

    All features are categorical, so these counts are sufficient statistics for a tree, and each
    level scans them instead of the examples. ``fold`` is a SQL expression for an example's fold.
    """

    def __init__(self, examples: DataFrame, inputs: Sequence[str], fold: str = "0"):
        counts = aggregate(
            assign(examples, fold=fold), ["fold", *inputs], **CLASS_COUNTS
        )
        self.inputs = tuple(inputs)
        self._table = scratch.checkpoint(counts)
        self._folds = aggregate(self._table, ["fold"], **CLASS_SUMS).collect()

    def class_sizes(self, folds: Sequence[int]) -> dict[str, int]:
        """Return the number of examples per class in the given folds."""
        fold_counts = [row for row in self._folds if row.fold in folds]
        return {name: sum(row[name] for row in fold_counts) for name in CLASSES}

    def grow(
        self,
        fold_sets: Sequence[Sequence[int]],
        max_depth: int,
        balanced: bool,
        min_leaf: int = MIN_LEAF,
    ) -> list[Tree]:
        """Train one tree per set of folds, using only the examples in those folds.

        With ``balanced``, every class has the same total weight in a tree's training examples.
        ``min_leaf`` is always an unweighted example count.
        """
        roots = (Node(tuple(self.class_sizes(folds).values())) for folds in fold_sets)
        trees = [Tree(self.inputs, balanced, {ROOT: root}) for root in roots]
        for level in range(max_depth):
            node_index = _NumberedNodes(trees, fold_sets)
            for split in self._best_splits(node_index, level, min_leaf):
                tree_id, path = node_index.nodes[split.node]
                equal_counts = tuple(split[name] for name in CLASSES)
                trees[tree_id].split(
                    path, self.inputs[split.input], split.category, equal_counts
                )
        return trees

    def outcomes(
        self, trees: Sequence[Tree], folds: Sequence[int], depths: Sequence[int]
    ) -> DataFrame:
        """Evaluate each tree, truncated to each depth, on its corresponding fold.

        Returns, per leaf and depth, ``dobra``, ``profundidade``, ``prevista`` and one count per
        actual class, null where no example reaches the leaf. One row per leaf is broadcast.
        """
        node_index = _NumberedNodes(trees, [[fold] for fold in folds])
        count_partition = partial(count_leaves, node_index.forest, node_index.walks)
        partial_counts = self._table.mapInArrow(
            count_partition, f"node BIGINT, {CLASS_COUNTS_DDL}"
        )
        leaf_counts = aggregate(partial_counts, ["node"], **CLASS_SUMS)

        labels = {
            (tree_id, path): trees[tree_id].prediction(path)
            for tree_id, path in node_index.nodes
        }
        records = (
            {
                "node": node_id,
                "dobra": folds[tree_id],
                "profundidade": depth,
                "prevista": labels[tree_id, path[: depth + 1]],
            }
            for node_id, (tree_id, path) in enumerate(node_index.nodes)
            if trees[tree_id].nodes[path].is_leaf
            for depth in depths
        )
        predictions = create_small_dataframe(
            partial_counts.sparkSession, records, _PREDICTIONS_DDL
        )
        return predictions.join(broadcast(leaf_counts), "node", "left")

    def _best_splits(
        self, node_index: "_NumberedNodes", level: int, min_leaf: int
    ) -> list[Row]:
        """Find the best split per node at ``level``; ties go to the first feature and category."""
        frontier = node_index.frontier(level, min_leaf)
        if not frontier:
            return []
        count_partition = partial(
            count_categories, node_index.forest, node_index.walks, list(frontier)
        )
        histograms = self._table.mapInArrow(count_partition, _HISTOGRAM_DDL)
        candidates = aggregate(histograms, ["node", "input", "category"], **CLASS_SUMS)

        parents = [frontier.get(node_id) for node_id in range(len(node_index.nodes))]
        parent = get(constant(parents, _PARENTS_DDL), expr("int(node)"))
        scored = _score_splits(candidates.withColumn("parent", parent), min_leaf)
        best_candidates = assign(
            scored, best="max(gain) OVER (PARTITION BY node)"
        ).filter(f"best > {TOLERANCE} AND gain >= best - {TOLERANCE}")
        tie_breaker = f"min(struct(input, category, {', '.join(CLASSES)}))"
        return (
            aggregate(best_candidates, ["node"], split=tie_breaker)
            .selectExpr("node", "split.*")
            .collect()
        )


def grow_tree(
    examples: DataFrame,
    inputs: Sequence[str],
    max_depth: int,
    balanced: bool,
    min_leaf: int = MIN_LEAF,
) -> Tree:
    """Train a single tree on all ``examples``."""
    return Profiles(examples, inputs).grow([[0]], max_depth, balanced, min_leaf)[0]


class _NumberedNodes:
    """A flat (tree id, path) index of several trees' nodes, and the forest that tasks traverse."""

    def __init__(self, trees: Sequence[Tree], fold_sets: Sequence[Sequence[int]]):
        self.trees = trees
        self.nodes = [
            (tree_id, path) for tree_id, tree in enumerate(trees) for path in tree.nodes
        ]
        node_ids = {key: node_id for node_id, key in enumerate(self.nodes)}
        flat_nodes = [trees[tree_id].nodes[path] for tree_id, path in self.nodes]
        inputs = trees[0].inputs

        def get_child_ids(branch: str) -> list[int]:
            return [
                node_ids.get((tree_id, path + branch), node_id)
                for (tree_id, path), node_id in node_ids.items()
            ]

        self.walks = [
            TreeTraversal(node_ids[tree_id, ROOT], folds)
            for tree_id, folds in enumerate(fold_sets)
        ]
        self.forest = Forest(
            inputs=inputs,
            classes=tuple(CLASSES),
            depth=max(len(path) for _, path in self.nodes) - 1,
            tested_input=[
                0 if node.is_leaf else inputs.index(node.input) for node in flat_nodes
            ],
            tested_category=[node.category for node in flat_nodes],
            if_equal=get_child_ids("1"),
            if_other=get_child_ids("0"),
        )

    def frontier(self, level: int, min_leaf: int) -> dict[int, dict]:
        """Return class counts and weights of the impure nodes at ``level`` large enough to split."""
        frontier = {}
        for node_id, (tree_id, path) in enumerate(self.nodes):
            tree = self.trees[tree_id]
            counts = tree.nodes[path].counts
            if (
                len(path) == level + 1
                and sum(counts) >= 2 * min_leaf
                and max(counts) < sum(counts)
            ):
                frontier[node_id] = {
                    "counts": counts,
                    "weights": list(map(float, tree.weights)),
                }
        return frontier


def _score_splits(candidates: DataFrame, min_leaf: int) -> DataFrame:
    """Add ``gain`` to candidate splits, keeping those with at least ``min_leaf`` examples per child."""
    parent_counts = [f"parent.counts[{index}]" for index in range(len(CLASSES))]
    equal_counts = list(CLASSES)
    other_counts = [
        f"({total} - {count})" for total, count in zip(parent_counts, equal_counts)
    ]
    meets_min_leaf = (
        f"least({' + '.join(equal_counts)}, {' + '.join(other_counts)}) >= {min_leaf}"
    )
    gain = (
        f"{_purity(equal_counts)} + {_purity(other_counts)} - {_purity(parent_counts)}"
    )
    return compute_once(candidates, gain=f"IF({meets_min_leaf}, {gain}, NULL)").filter(
        "gain IS NOT NULL"
    )


def _purity(counts: Sequence[str]) -> str:
    """Build SQL for a node's weighted purity, ``weight * (1 - Gini impurity)``.

    The children's weights sum to the parent's, so the purity gain equals the impurity decrease.
    """
    weighted_counts = [
        f"({count} * parent.weights[{index}])" for index, count in enumerate(counts)
    ]
    sum_of_squares = " + ".join(
        f"pow({weighted_count}, 2)" for weighted_count in weighted_counts
    )
    return f"({sum_of_squares}) / ({' + '.join(weighted_counts)})"
