"""Train the severity decision tree on data that passes the quality gate, and score accidents."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wreckon.errors import TooFewClassesError
from wreckon.mining import training
from wreckon.mining.examples import TRAINING_MIN_SUPPORT, select_examples
from wreckon.mining.tree import IMPORTANCES_DDL, Tree
from wreckon.schema import CLASS_COLUMN, CLASSES
from wreckon.sources import files
from wreckon.sources.tables import (
    collect_records,
    require_columns,
    create_small_dataframe,
    write_tables,
)
from wreckon.validation import gate
from wreckon.validation.rules import Rulebook

log = logging.getLogger(__name__)

READABLE_DEPTH = 4


class TrainingResult(NamedTuple):
    """The written test metrics per model and class, and the content of ``summary.json``."""

    metrics: DataFrame
    summary: dict


def run(
    base: DataFrame,
    features: Sequence[str],
    rulebook: Rulebook | None,
    output: str,
    balanced: bool = False,
    depths: Sequence[int] = training.DEPTHS,
    min_support: int = TRAINING_MIN_SUPPORT,
) -> TrainingResult:
    """Train a decision tree and save it to ``tree`` or ``balanced_tree`` under ``output``.

    Writes ``metrics`` with the confusion counts, ``depth_search``, ``importances``, ``rules.txt``,
    ``model.json`` and ``summary.json``. Nothing is written if ``base`` fails validation or has
    fewer than two classes. Pass ``None`` for ``rulebook`` to skip validation.
    """
    spark = base.sparkSession
    split = build_holdout_split(base, features, rulebook)
    class_counts = {
        label: split.training_sizes[name] + split.test_sizes[name]
        for name, label in CLASSES.items()
    }
    low_support_classes = {
        label: count for label, count in class_counts.items() if count < min_support
    }
    if low_support_classes:
        log.warning(
            "classes with fewer than %d examples: %s", min_support, low_support_classes
        )

    folder = f"{output}/{'balanced_tree' if balanced else 'tree'}"
    experiment = training.Experiment(split, balanced, depths)
    tree = experiment.tree
    metrics = write_tables(
        folder,
        metrics=experiment.report(),
        depth_search=create_small_dataframe(
            spark, experiment.search, training.SEARCH_DDL
        ),
        importances=create_small_dataframe(spark, tree.importances(), IMPORTANCES_DDL),
    )["metrics"]
    scores = {
        record["modelo"]: {name: record[name] for name in training.OVERALL_METRICS}
        for record in collect_records(metrics, by="modelo")
    }
    summary = {
        "entradas": list(features),
        "balanceado": balanced,
        "profundidade": experiment.depth,
        "treino": sum(split.training_sizes.values()),
        "teste": sum(split.test_sizes.values()),
        "classes_abaixo_do_minimo": low_support_classes,
        "resultados": scores,
        "arvore_supera_referencia": {
            name: scores[training.TREE_MODEL][name]
            > scores[training.BASELINE_MODEL][name]
            for name in training.OVERALL_METRICS
        },
    }
    rules = "".join(f"{rule}\n" for rule in tree.truncated(READABLE_DEPTH).rules())
    files.write_text(spark, f"{folder}/rules.txt", rules)
    files.write_json(spark, f"{folder}/model.json", tree.to_document())
    files.write_json(spark, f"{folder}/summary.json", summary)
    return TrainingResult(metrics, summary)


def build_holdout_split(
    base: DataFrame, features: Sequence[str], rulebook: Rulebook | None
) -> training.HoldoutSplit:
    """Build the train/test split; ``base`` must pass ``rulebook``, if given, and have 2+ classes."""
    if rulebook:
        gate.enforce_gate(base, rulebook)
    split = training.HoldoutSplit(select_examples(base, features), features)
    if not split.has_two_classes():
        raise TooFewClassesError(
            "training needs examples of at least two severity classes"
        )
    return split


def load_tree(spark: SparkSession, path: str) -> Tree:
    """Load a tree from a ``model.json`` written by :func:`run`."""
    return Tree.from_document(files.read_json(spark, path))


def score(tree: Tree, base: DataFrame) -> DataFrame:
    """Predict each accident's class, keeping the recorded class in a separate column."""
    require_columns(base, ("id", *tree.inputs, CLASS_COLUMN), "the scored base")
    return tree.predict(base, id="id", classe_registrada=CLASS_COLUMN)
