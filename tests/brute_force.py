"""Brute-force reference decision tree and metrics for validating the distributed versions."""

from collections import Counter, defaultdict
from typing import NamedTuple


class ReferenceNode(NamedTuple):
    counts: Counter
    prediction: str
    test: tuple[str, str] | None
    gain: float


def grow(
    examples, features, max_depth, balanced, min_samples_leaf=50
) -> dict[str, ReferenceNode]:
    """Fit a decision tree by exhaustive split search and return its nodes keyed by path."""
    class_counts = Counter(example["classe"] for example in examples)
    class_weights = {
        label: 1 / (len(class_counts) * n if balanced else len(examples))
        for label, n in class_counts.items()
    }
    nodes = {}

    def impurity(counts):
        weights = [class_weights[label] * count for label, count in counts.items()]
        return sum(weights) * (
            1 - sum((weight / sum(weights)) ** 2 for weight in weights)
        )

    def build_subtree(path, rows):
        counts = Counter(row["classe"] for row in rows)
        gains = {}
        for feature in features if len(path) <= max_depth else ():
            counts_by_category = defaultdict(Counter)
            for row in rows:
                counts_by_category[row[feature]][row["classe"]] += 1
            for category, match_counts in sorted(counts_by_category.items()):
                if (
                    min_samples_leaf
                    <= match_counts.total()
                    <= len(rows) - min_samples_leaf
                ):
                    rest_counts = counts - match_counts
                    gains[feature, category] = (
                        impurity(counts)
                        - impurity(match_counts)
                        - impurity(rest_counts)
                    )
        best_gain = max(gains.values(), default=0)
        best_split = (
            next(split for split in gains if gains[split] >= best_gain - 1e-12)
            if best_gain > 1e-12
            else None
        )
        max_weight = max(
            class_weights[label] * count for label, count in counts.items()
        )
        prediction = min(
            label
            for label in counts
            if class_weights[label] * counts[label] >= max_weight - 1e-12
        )
        nodes[path] = ReferenceNode(
            counts, prediction, best_split, gains.get(best_split, 0)
        )
        if best_split:
            build_subtree(
                path + "1", [row for row in rows if row[best_split[0]] == best_split[1]]
            )
            build_subtree(
                path + "0", [row for row in rows if row[best_split[0]] != best_split[1]]
            )

    build_subtree("r", examples)
    return nodes


def predict(nodes: dict[str, ReferenceNode], row: dict) -> str:
    """Return the predicted class of the leaf that the row reaches."""
    path = "r"
    while split := nodes[path].test:
        path += "1" if row[split[0]] == split[1] else "0"
    return nodes[path].prediction


def macro_f1(pairs: list[tuple[str, str]]) -> float:
    """Return the mean F1 score over the classes present in the (actual, predicted) pairs."""
    scores = []
    for label in sorted({label for pair in pairs for label in pair}):
        true_positives = pairs.count((label, label))
        precision = true_positives / max(
            1, sum(predicted == label for _, predicted in pairs)
        )
        recall = true_positives / max(1, sum(actual == label for actual, _ in pairs))
        scores.append(
            2 * precision * recall / (precision + recall) if true_positives else 0
        )
    return sum(scores) / len(scores)
