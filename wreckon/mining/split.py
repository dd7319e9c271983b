"""An exact, deterministic, stratified 80/20 train/test split with stratified training folds."""

from pyspark.sql import DataFrame

from wreckon.errors import QualityError
from wreckon.functions.sql import aggregate, assign, literal, project
from wreckon.operators.ranking import with_shuffled_rank

SEED = 42
FOLDS = 5
TRAINING, TEST = "treino", "teste"


def held_out(class_size: str) -> str:
    """Build SQL for a class's test set size: 20% of ``class_size``, to the nearest integer."""
    return f"(({class_size}) + 2) DIV 5"


def split_examples(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the train/test assignment ``conjunto`` and, for training examples, the fold ``dobra``."""
    ranked = with_shuffled_rank(examples, "classe", "id", seed)
    return project(
        assign(ranked, place=f"rank - {held_out('stratum_size')}"),
        *examples.columns,
        conjunto=f"IF(place < 0, {literal(TEST)}, {literal(TRAINING)})",
        dobra=f"IF(place < 0, NULL, CAST(place % {FOLDS} AS INT))",
    )


def require_disjoint(split: DataFrame) -> None:
    """Raise :class:`QualityError` if any accident is in both the training and the test set."""
    membership = aggregate(
        split,
        ["id"],
        trains=f"bool_or(conjunto = {literal(TRAINING)})",
        tests=f"bool_or(conjunto = {literal(TEST)})",
    )
    overlap_count = membership.filter("trains AND tests").count()
    if overlap_count:
        raise QualityError(
            f"{overlap_count} ids are in both the training and the test set"
        )
