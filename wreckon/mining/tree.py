"""Decision tree over categorical features, with predictions, rules and feature importances.

Each split tests whether a feature equals a category, which is equivalent to splitting on that
category's one-hot column. Categories unseen in training fail every equality test.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame

from wreckon.functions.sql import literal, project, quoted
from wreckon.functions.text import fill_missing_label
from wreckon.mining.examples import CLASS_COUNTS_DDL
from wreckon.schema import CLASSES

ROOT = "r"

# Gains and class weights within this tolerance are treated as tied.
TOLERANCE = 1e-12

NODES_DDL = (
    "caminho STRING, profundidade INT, entrada STRING, categoria STRING, "
    f"{CLASS_COUNTS_DDL}, classe_prevista STRING"
)
IMPORTANCES_DDL = "atributo STRING, posicao INT, importancia DOUBLE, divisoes BIGINT"


@dataclass(frozen=True)
class Node:
    """A tree node with per-class training counts and, for internal nodes, a split condition."""

    counts: tuple[int, ...]
    input: str | None = None
    category: str | None = None

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no split condition."""
        return self.input is None


@dataclass
class Tree:
    """A decision tree with nodes keyed by path.

    The root path is ``r``. A child appends 1 for the true branch or 0 for the false branch.
    """

    inputs: tuple[str, ...]
    balanced: bool
    nodes: dict[str, Node]

    @property
    def class_count(self) -> int:
        """The number of classes present in the training data."""
        return sum(count > 0 for count in self.nodes[ROOT].counts)

    @cached_property
    def weights(self) -> list[Fraction]:
        """The sample weight for each class, normalized to sum to 1 over all training examples."""
        counts = self.nodes[ROOT].counts
        denominators = [
            self.class_count * count if self.balanced else sum(counts)
            for count in counts
        ]
        return [
            Fraction(1, denominator) if denominator else Fraction(0)
            for denominator in denominators
        ]

    def split(
        self, path: str, feature: str, category: str, match_counts: tuple[int, ...]
    ) -> None:
        """Split a leaf on ``feature = category``, given the true branch's per-class counts."""
        counts = self.nodes[path].counts
        self.nodes[path] = Node(counts, feature, category)
        self.nodes[path + "1"] = Node(match_counts)
        self.nodes[path + "0"] = Node(
            tuple(total - matched for total, matched in zip(counts, match_counts))
        )

    def prediction(self, path: str) -> str:
        """Return the node's class with the highest weighted count, breaking ties alphabetically."""
        weighted_counts = dict(zip(CLASSES.values(), map(float, self._masses(path))))
        max_weight = max(weighted_counts.values())
        return min(
            label
            for label, weight in weighted_counts.items()
            if weight >= max_weight - TOLERANCE
        )

    def truncated(self, depth: int) -> "Tree":
        """Return a copy of the tree pruned to ``depth``.

        Splits are chosen greedily, so this is equivalent to training with that maximum depth.
        """
        nodes = {
            path: node if len(path) <= depth else Node(node.counts)
            for path, node in self.nodes.items()
            if len(path) <= depth + 1
        }
        return replace(self, nodes=nodes)

    def predict(self, df: DataFrame, /, **passthrough: str) -> DataFrame:
        """Return the ``passthrough`` columns and ``classe_prevista`` per row, without a shuffle."""
        features_df = project(
            df,
            **passthrough,
            **{name: fill_missing_label(quoted(name)) for name in self.inputs},
        )
        return project(features_df, *passthrough, classe_prevista=self._as_sql(ROOT))

    def describe(self) -> list[dict]:
        """Return one record per node with its split condition, class counts and prediction."""
        return [
            {
                "caminho": path,
                "profundidade": len(path) - 1,
                "entrada": node.input,
                "categoria": node.category,
                **dict(zip(CLASSES, node.counts)),
                "classe_prevista": self.prediction(path),
            }
            for path, node in self.nodes.items()
        ]

    def rules(self, path: str = ROOT, conditions: Sequence[str] = ()) -> Iterator[str]:
        """Yield a human-readable decision rule for each leaf."""
        node = self.nodes[path]
        if node.is_leaf:
            antecedent = " & ".join(conditions) or "(todos)"
            yield f"{antecedent} -> {self.prediction(path)} (n={sum(node.counts)})"
        else:
            yield from self.rules(
                path + "1", (*conditions, f"{node.input} = {node.category}")
            )
            yield from self.rules(
                path + "0", (*conditions, f"{node.input} != {node.category}")
            )

    def importances(self, top_n: int = 25) -> list[dict]:
        """Return the ``top_n`` one-hot features by share of total gain, using exact arithmetic."""
        gains: dict[str, list[Fraction]] = {}
        for path, node in self.nodes.items():
            if not node.is_leaf:
                gain = self._impurity(path) - sum(
                    self._impurity(path + branch) for branch in "10"
                )
                gains.setdefault(f"{node.input}_{node.category}", []).append(gain)
        gain_by_feature = {name: sum(values) for name, values in gains.items()}
        total_gain = sum(gain_by_feature.values())
        top_features = sorted(
            gain_by_feature, key=lambda name: (-gain_by_feature[name], name)
        )[:top_n]
        return [
            {
                "atributo": name,
                "posicao": rank,
                "importancia": float(gain_by_feature[name] / total_gain),
                "divisoes": len(gains[name]),
            }
            for rank, name in enumerate(top_features, 1)
        ]

    def to_document(self) -> dict:
        """Convert the tree to a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict) -> "Tree":
        """Build a tree from the output of :meth:`to_document`."""
        nodes = {
            path: Node(tuple(node["counts"]), node["input"], node["category"])
            for path, node in document["nodes"].items()
        }
        return cls(tuple(document["inputs"]), document["balanced"], nodes)

    def _as_sql(self, path: str) -> str:
        node = self.nodes[path]
        if node.is_leaf:
            return literal(self.prediction(path))
        true_sql = self._as_sql(path + "1")
        false_sql = self._as_sql(path + "0")
        condition = f"{quoted(node.input)} = {literal(node.category)}"
        return (
            true_sql
            if true_sql == false_sql
            else f"IF({condition}, {true_sql}, {false_sql})"
        )

    def _masses(self, path: str) -> list[Fraction]:
        return [
            count * weight
            for count, weight in zip(self.nodes[path].counts, self.weights)
        ]

    def _impurity(self, path: str) -> Fraction:
        weighted_counts = self._masses(path)
        return sum(weighted_counts) - sum(
            count * count for count in weighted_counts
        ) / sum(weighted_counts)
