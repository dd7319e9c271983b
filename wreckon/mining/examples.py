"""Select labelled accidents for model training and aggregate them into class counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wreckon.functions.sql import aggregate, assign, literal, is_in, project, quoted
from wreckon.functions.text import fill_missing_label
from wreckon.schema import CLASS_COLUMN, CLASSES, YES
from wreckon.sources.tables import require_columns

VALIDATOR_MIN_SUPPORT = 30
TRAINING_MIN_SUPPORT = 50

CLASS_COUNTS = {
    name: f"count_if(classe = {literal(label)})" for name, label in CLASSES.items()
}
CLASS_SUMS = {name: f"coalesce(sum({name}), 0)" for name in CLASSES}
CLASS_COUNTS_DDL = ", ".join(f"{name} BIGINT" for name in CLASSES)

_ELIGIBLE = f"elegivel_modelo = {literal(YES)}"


def select_examples(accidents: DataFrame, inputs: Sequence[str] = ()) -> DataFrame:
    """Select ``id``, the allowed ``inputs`` and ``classe`` for eligible accidents of a known class.

    Columns are selected from an allow-list, never by exclusion, to prevent target leakage.
    """
    require_columns(
        accidents, ("id", *inputs, CLASS_COLUMN, "elegivel_modelo"), "the training base"
    )
    labelled = accidents.filter(
        f"{_ELIGIBLE} AND {is_in(CLASS_COLUMN, CLASSES.values())}"
    )
    return project(
        labelled,
        "id",
        **{name: fill_missing_label(quoted(name)) for name in inputs},
        classe=CLASS_COLUMN,
    )


def categories(inputs: Sequence[str]) -> str:
    """Build a SQL array of a row's categories in feature order; missing values form a category."""
    return f"array({', '.join(fill_missing_label(quoted(name)) for name in inputs)})"


def class_support(accidents: DataFrame) -> DataFrame:
    """Compute support, low-support flags and a balanced weight per class of eligible accidents."""
    labels = project(
        accidents.filter(_ELIGIBLE), classe=fill_missing_label(CLASS_COLUMN)
    )
    return assign(
        aggregate(labels, ["classe"], suporte="count(*)"),
        **{
            f"abaixo_de_{min_support}": f"suporte < {min_support}"
            for min_support in (VALIDATOR_MIN_SUPPORT, TRAINING_MIN_SUPPORT)
        },
        peso_balanceado="sum(suporte) OVER () / (count(*) OVER () * suporte)",
        treino_possivel=f"count_if({is_in('classe', CLASSES.values())}) OVER () >= 2",
    )
