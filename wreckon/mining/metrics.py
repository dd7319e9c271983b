"""Classification metrics from counts of examples by actual and predicted class.

The input has a predicted label ``prevista`` and one count column per actual class. Each model is
reduced to a single row of nine counts, so the summation order is fixed and results are bitwise
reproducible. Division by zero returns 0.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from wreckon.functions.sql import aggregate, inline, literal, project, struct
from wreckon.schema import CLASSES


def macro_f1(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the example count ``exemplos`` and the unrounded ``macro_f1`` for each model."""
    example_count = _sum(map(_support_column, CLASSES))
    return project(
        _confusion_matrix(outcomes, keys),
        *keys,
        exemplos=example_count,
        macro_f1=_macro_f1(),
    )


def class_report(outcomes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix row and metrics per model and class, rounded to four decimals."""
    class_metrics = inline(
        struct(
            classe=literal(label),
            suporte=_support_column(name),
            **{
                f"prev_{predicted}": _confusion_column(name, predicted)
                for predicted in CLASSES
            },
            precisao=_round_half_up(
                _safe_divide(
                    _confusion_column(name, name), _predicted_count_column(name)
                )
            ),
            recall=_round_half_up(_recall(name)),
            f1=_round_half_up(_f1(name)),
        )
        for name, label in CLASSES.items()
    )
    correct_count = _sum(_confusion_column(name, name) for name in CLASSES)
    present_class_count = _sum(f"int({_support_column(name)} > 0)" for name in CLASSES)
    return _confusion_matrix(outcomes, keys).selectExpr(
        *keys,
        class_metrics,
        f"{_round_half_up(_safe_divide(correct_count, _sum(map(_support_column, CLASSES))))} AS acuracia_global",
        f"{_round_half_up(_safe_divide(_sum(map(_recall, CLASSES)), present_class_count))} AS acuracia_balanceada",
        f"{_round_half_up(_macro_f1())} AS macro_f1",
    )


def _confusion_matrix(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_exprs = {}
    for name, label in CLASSES.items():
        is_predicted = f"prevista = {literal(label)}"
        count_exprs[_support_column(name)] = name
        count_exprs[_predicted_count_column(name)] = (
            f"IF({is_predicted}, {_sum(CLASSES)}, 0)"
        )
        count_exprs |= {
            _confusion_column(actual, name): f"IF({is_predicted}, {actual}, 0)"
            for actual in CLASSES
        }
    sums = {name: f"coalesce(sum({count}), 0)" for name, count in count_exprs.items()}
    return aggregate(outcomes, keys, **sums)


def _confusion_column(actual: str, predicted: str) -> str:
    return f"{actual}_as_{predicted}"


def _support_column(name: str) -> str:
    return f"actual_{name}"


def _predicted_count_column(name: str) -> str:
    return f"predicted_{name}"


def _recall(name: str) -> str:
    return _safe_divide(_confusion_column(name, name), _support_column(name))


def _f1(name: str) -> str:
    return _safe_divide(
        f"2 * {_confusion_column(name, name)}",
        f"{_support_column(name)} + {_predicted_count_column(name)}",
    )


def _macro_f1() -> str:
    presence_flags = (
        f"int({_support_column(name)} + {_predicted_count_column(name)} > 0)"
        for name in CLASSES
    )
    return _safe_divide(_sum(map(_f1, CLASSES)), _sum(presence_flags))


def _sum(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _safe_divide(numerator: str, count: str) -> str:
    """Build SQL to divide by ``count``, treating a zero count as 1.

    The numerator is 0 whenever the count is, so the result in that case is 0.
    """
    return f"(({numerator}) / greatest({count}, 1))"


def _round_half_up(value: str) -> str:
    """Round half up to four decimals, first removing floating-point error that could hide a tie."""
    return f"round(round({value}, 14), 4)"
