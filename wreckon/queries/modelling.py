"""Queries for preparing training data and for training and evaluating severity decision trees."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents import cleaning
from wreckon.errors import BaseRejectedError, TooFewClassesError
from wreckon.mining import examples, split, training
from wreckon.mining.encoding import OneHotEncoder, vocabulary
from wreckon.mining.growth import grow_tree
from wreckon.mining.tree import IMPORTANCES_DDL, NODES_DDL, Tree
from wreckon.plans import train
from wreckon.queries.validation import LIMITS
from wreckon.sources.dataset import Dataset
from wreckon.sources.tables import create_small_dataframe, write_table
from wreckon.validation.rules import Rulebook

log = logging.getLogger(__name__)

SHALLOW, DEEP = 4, 10


def train_severity_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job and return test metrics for the tree and the baseline."""
    return _train(spark, folder, balanced=False)


def train_balanced_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job with balanced class weights to improve minority class recall."""
    return _train(spark, folder, balanced=True)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate both trees and the baseline on the same test set to show class weighting trade-offs."""
    data = Dataset(spark, folder)
    feature_columns = data.config.model_inputs
    rulebook = Rulebook(data.config, LIMITS)
    try:
        return training.compare_models(
            train.build_holdout_split(data.base(), feature_columns, rulebook)
        )
    except (BaseRejectedError, TooFewClassesError) as exc:
        log.warning("no training: %s", exc)
        return create_small_dataframe(spark, [], training.COMPARISON_DDL)


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training table with only the columns allowed by the data contract."""
    data = Dataset(spark, folder)
    return examples.select_examples(data.base(), data.config.model_inputs)


def class_support(spark: SparkSession, folder: str) -> DataFrame:
    """Return each class's eligible accident count, low-support flags and balanced class weight."""
    return examples.class_support(Dataset(spark, folder).base())


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each example's split and fold, checking that train and test are disjoint."""
    data = Dataset(spark, folder)
    assignments = split.split_examples(examples.select_examples(data.base()))
    saved_assignments = write_table(assignments, data.output("split"))
    split.require_disjoint(saved_assignments)
    return saved_assignments


def one_hot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the drafts with an encoder fitted on the published base table."""
    data = Dataset(spark, folder)
    feature_columns = data.config.model_inputs
    encoder = OneHotEncoder(
        examples.select_examples(data.base(), feature_columns), feature_columns
    )
    return encoder.encode(data.drafts(), keep=["linha"])


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature column, category and example count for each one-hot index."""
    data = Dataset(spark, folder)
    feature_columns = data.config.model_inputs
    return vocabulary(
        examples.select_examples(data.base(), feature_columns), feature_columns
    )


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for the majority class baseline, which any model must outperform."""
    return training.majority_baseline(
        examples.select_examples(Dataset(spark, folder).base())
    )


def depth_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class-weighted tree's cross-validation score for every depth and fold."""
    data = Dataset(spark, folder)
    feature_columns = data.config.model_inputs
    holdout_split = training.HoldoutSplit(
        examples.select_examples(data.base(), feature_columns), feature_columns
    )
    can_search = holdout_split.has_two_classes(min_examples=split.FOLDS)
    scores = (
        training.Experiment(holdout_split, balanced=True).search if can_search else []
    )
    return create_small_dataframe(spark, scores, training.SEARCH_DDL)


def tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes and class counts of a shallow class-weighted tree trained on all examples."""
    tree = _train_balanced_tree(Dataset(spark, folder), SHALLOW)
    return create_small_dataframe(
        spark, tree.describe() if tree.class_count else [], NODES_DDL
    )


def tree_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 feature importances of a deep class-weighted tree trained on all examples."""
    tree = _train_balanced_tree(Dataset(spark, folder), DEEP)
    return create_small_dataframe(spark, tree.importances(), IMPORTANCES_DDL)


def score_new_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the severity of newly cleaned accidents with a tree trained on the published base table."""
    data = Dataset(spark, folder)
    tree = _train_balanced_tree(data, SHALLOW)
    predictions = train.score(
        tree, cleaning.build_base_without_totals(data.raw_rows(), data.config)
    )
    return predictions if tree.class_count >= 2 else predictions.limit(0)


def _train_balanced_tree(data: Dataset, depth: int) -> Tree:
    feature_columns = data.config.model_inputs
    return grow_tree(
        examples.select_examples(data.base(), feature_columns),
        feature_columns,
        depth,
        balanced=True,
    )


def _train(spark: SparkSession, folder: str, balanced: bool) -> DataFrame:
    data = Dataset(spark, folder)
    feature_columns = data.config.model_inputs
    rulebook = Rulebook(data.config, LIMITS)
    try:
        return train.run(
            data.base(), feature_columns, rulebook, data.output("train"), balanced
        ).metrics
    except (BaseRejectedError, TooFewClassesError) as exc:
        log.warning("no training: %s", exc)
        return create_small_dataframe(spark, [], training.REPORT_DDL)
