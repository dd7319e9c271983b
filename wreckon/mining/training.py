"""Tune tree depth by cross-validation and evaluate against the majority-class baseline."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from wreckon.functions.sql import aggregate, assign, literal, is_in, project
from wreckon.mining import metrics
from wreckon.mining.examples import CLASS_COUNTS, CLASS_COUNTS_DDL
from wreckon.mining.growth import Profiles
from wreckon.mining.split import FOLDS, held_out, require_disjoint, split_examples
from wreckon.mining.tree import Tree
from wreckon.operators.joins import union_all
from wreckon.schema import CLASSES
from wreckon.session import run_concurrently
from wreckon.sources import scratch
from wreckon.sources.tables import collect_records, create_small_dataframe

DEPTHS = (3, 4, 5, 6, 8, 10)
TREE_MODEL = "arvore"
BALANCED_MODEL = "arvore_balanceada"
BASELINE_MODEL = "referencia"
OVERALL_METRICS = ("acuracia_global", "acuracia_balanceada", "macro_f1")

_TEST_FOLD = -1

SEARCH_DDL = "profundidade INT, dobra INT, exemplos BIGINT, macro_f1 DOUBLE, media DOUBLE, escolhida BOOLEAN"
REPORT_DDL = (
    "modelo STRING, classe STRING, profundidade INT, suporte BIGINT, "
    + "".join(f"prev_{name} BIGINT, " for name in CLASSES)
    + "precisao DOUBLE, recall DOUBLE, f1 DOUBLE, "
    "acuracia_global DOUBLE, acuracia_balanceada DOUBLE, macro_f1 DOUBLE"
)
COMPARISON_DDL = ", ".join(
    (
        "modelo STRING, profundidade INT",
        *(f"{name} DOUBLE" for name in OVERALL_METRICS),
        *(f"supera_{name} BOOLEAN" for name in OVERALL_METRICS),
    )
)


class HoldoutSplit:
    """``examples`` split into a test set and training folds, before anything is fitted."""

    def __init__(self, examples: DataFrame, inputs: Sequence[str]):
        self.spark = examples.sparkSession
        split = scratch.materialize(split_examples(examples))
        _, self.profiles = run_concurrently(
            self.spark,
            lambda: require_disjoint(split),
            lambda: Profiles(split, inputs, fold=f"coalesce(dobra, {_TEST_FOLD})"),
        )
        self.training_sizes = self.profiles.class_sizes(range(FOLDS))
        self.test_sizes = self.profiles.class_sizes([_TEST_FOLD])

    def has_two_classes(self, min_examples: int = 1) -> bool:
        """Return whether two or more classes have at least ``min_examples`` training examples."""
        return sum(size >= min_examples for size in self.training_sizes.values()) >= 2


@dataclass
class Experiment:
    """Tunes a tree's depth on the training folds; the test set is used only by :meth:`report`."""

    data: HoldoutSplit
    balanced: bool
    depths: Sequence[int] = DEPTHS

    @cached_property
    def search(self) -> list[dict]:
        """Macro-F1 per depth and validation fold, with each depth's mean and a best-depth flag."""
        depths = sorted(set(self.depths))
        outcomes = self.data.profiles.outcomes(
            self._trees[:FOLDS], range(FOLDS), depths
        )
        scores = collect_records(metrics.macro_f1(outcomes, ["profundidade", "dobra"]))
        mean_scores = {
            depth: fmean(
                score["macro_f1"] for score in scores if score["profundidade"] == depth
            )
            for depth in depths
        }
        best_depth = max(depths, key=mean_scores.get)
        for score in scores:
            score["media"] = mean_scores[score["profundidade"]]
            score["escolhida"] = score["profundidade"] == best_depth
        return scores

    @property
    def depth(self) -> int:
        """The depth with the best mean score; ties go to the smallest depth."""
        return next(
            entry["profundidade"] for entry in self.search if entry["escolhida"]
        )

    @property
    def tree(self) -> Tree:
        """The tree fitted on all training examples, truncated to the selected depth."""
        return self._trees[FOLDS].truncated(self.depth)

    def report(self, model_name: str = TREE_MODEL) -> DataFrame:
        """Return confusion counts and test metrics for the tree (``model_name``) and the baseline."""
        data = self.data
        tree_outcomes = data.profiles.outcomes([self.tree], [_TEST_FOLD], [self.depth])
        baseline_outcomes = _majority_outcomes(
            data.spark, data.training_sizes, data.test_sizes
        )
        outcomes = union_all(
            assign(tree_outcomes, modelo=literal(model_name)),
            assign(baseline_outcomes, modelo=literal(BASELINE_MODEL)),
        )
        report = metrics.class_report(outcomes, ["modelo", "profundidade"])
        ordered_columns = dict.fromkeys(
            ("modelo", "classe", "profundidade", *report.columns)
        )
        return _filter_present_classes(
            project(report, *ordered_columns), data.training_sizes
        )

    @cached_property
    def _trees(self) -> list[Tree]:
        """One tree per held-out fold, then one fitted on all folds, each at the maximum depth."""
        folds = range(FOLDS)
        fold_sets = [
            [fold for fold in folds if fold != validation_fold]
            for validation_fold in folds
        ]
        return self.data.profiles.grow(
            [*fold_sets, folds], max(self.depths), self.balanced
        )


def compare_models(data: HoldoutSplit, depths: Sequence[int] = DEPTHS) -> DataFrame:
    """Evaluate the unweighted tree, the balanced tree and the baseline on the same test set.

    The ``supera_*`` columns flag the metrics on which a model outperforms the baseline.
    """
    reports = run_concurrently(
        data.spark,
        lambda: Experiment(data, False, depths).report(TREE_MODEL),
        lambda: Experiment(data, True, depths).report(BALANCED_MODEL),
    )
    overall_metrics = project(
        union_all(*reports), "modelo", "profundidade", *OVERALL_METRICS
    ).distinct()
    is_baseline = f"modelo = {literal(BASELINE_MODEL)}"
    return assign(
        overall_metrics,
        **{
            f"supera_{name}": f"{name} > max(IF({is_baseline}, {name}, NULL)) OVER ()"
            for name in OVERALL_METRICS
        },
    )


def majority_baseline(examples: DataFrame) -> DataFrame:
    """Compute test metrics for a baseline that always predicts the majority training class.

    The metrics depend only on the per-class holdout sizes, not on which examples are held out.
    """
    class_sizes = aggregate(examples, **CLASS_COUNTS)
    (row,) = assign(
        class_sizes, **{f"test_{name}": held_out(name) for name in CLASSES}
    ).collect()
    test_sizes = {name: row[f"test_{name}"] for name in CLASSES}
    training_sizes = {name: row[name] - test_sizes[name] for name in CLASSES}
    outcomes = _majority_outcomes(examples.sparkSession, training_sizes, test_sizes)
    return _filter_present_classes(metrics.class_report(outcomes), training_sizes)


def _majority_outcomes(
    spark: SparkSession,
    training_sizes: Mapping[str, int],
    test_sizes: Mapping[str, int],
) -> DataFrame:
    majority_class = min(
        CLASSES, key=lambda name: (-training_sizes[name], CLASSES[name])
    )
    outcome = {"prevista": CLASSES[majority_class], **test_sizes}
    return create_small_dataframe(
        spark, [outcome], f"prevista STRING, {CLASS_COUNTS_DDL}"
    )


def _filter_present_classes(
    report: DataFrame, class_sizes: Mapping[str, int]
) -> DataFrame:
    return report.filter(
        is_in("classe", (CLASSES[name] for name, size in class_sizes.items() if size))
    )
