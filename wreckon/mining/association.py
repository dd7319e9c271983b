"""Measure the association of severity with individual conditions and their combinations."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, try_element_at

from wreckon.functions.sql import (
    aggregate,
    assign,
    constant,
    is_in,
    project,
    quoted,
    text_array,
)
from wreckon.mining.examples import CLASS_COUNTS, CLASS_SUMS, categories
from wreckon.schema import CLASSES
from wreckon.session import run_concurrently
from wreckon.sources import scratch
from wreckon.sources.tables import create_small_dataframe

_SUPPORT_COUNT = f"({' + '.join(CLASSES)})"
_PATTERNS_DDL = "padrao STRING, classe STRING, tamanho INT, cobertos BIGINT, na_classe BIGINT, lift DOUBLE"


def chi_square(examples: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each feature and the class."""
    class_sizes = {name: size for name, size in _class_sizes(examples).items() if size}
    total = sum(class_sizes.values())
    expected = {
        name: f"({_SUPPORT_COUNT} * ({size}L / {total}L))"
        for name, size in class_sizes.items()
    }
    chi_square_terms = " + ".join(
        f"pow({name} - {count}, 2) / {count}" for name, count in expected.items()
    )
    feature_stats = aggregate(
        _category_counts(examples, inputs),
        ["input"],
        categorias="count(*)",
        statistic=f"IF(count(*) = 1, 0D, sum({chi_square_terms or '0D'}))",
    )
    max_statistic = f"{total}L * (least(categorias, {len(class_sizes)}) - 1)"
    return project(
        feature_stats,
        entrada=f"{text_array(inputs)}[input]",
        categorias="categorias",
        exemplos=f"{total}L",
        graus_liberdade=f"(categorias - 1) * ({len(class_sizes) - 1})",
        qui_quadrado="statistic",
        v_cramer=f"least(1D, sqrt(coalesce(try_divide(statistic, {max_statistic}), 0)))",
    )


def mine_severity_patterns(
    examples: DataFrame,
    inputs: Sequence[str],
    min_support_count: int = 200,
    min_support: Fraction = Fraction(1, 100),
    min_lift: Fraction = Fraction(5, 4),
) -> DataFrame:
    """Find all frequent combinations of conditions whose lift for a class is at least ``min_lift``.

    Patterns over the same features cover disjoint examples, so at most ``1 / min_support`` are
    frequent for each feature subset, regardless of data size. This bound makes it safe to collect
    them to the driver and embed them in a query plan.
    """
    class_sizes = _class_sizes(examples)
    total = sum(class_sizes.values())
    support_filter = (
        f"{_SUPPORT_COUNT} >= {max(min_support_count, math.ceil(min_support * total))}"
    )
    encoder = _PatternEncoder(
        inputs, _category_counts(examples, inputs).filter(support_filter).collect()
    )

    records = []
    for pattern in _find_frequent_patterns(
        encoder.encode(examples), inputs, support_filter
    ):
        conditions = encoder.decode(pattern.code)
        support_count = sum(pattern[name] for name in CLASSES)
        for name, label in CLASSES.items():
            lift = (
                Fraction(pattern[name] * total, support_count * class_sizes[name])
                if class_sizes[name]
                else 0
            )
            if lift >= min_lift:
                records.append(
                    {
                        "padrao": " & ".join(conditions),
                        "classe": label,
                        "tamanho": len(conditions),
                        "cobertos": support_count,
                        "na_classe": pattern[name],
                        "lift": float(lift),
                    }
                )
    return create_small_dataframe(examples.sparkSession, records, _PATTERNS_DDL)


class _PatternEncoder:
    """Encodes a pattern as a mixed-radix integer with one digit per feature (0 for no condition).

    A pattern's code is the sum of its conditions' codes.
    """

    def __init__(self, inputs: Sequence[str], frequent_categories: Sequence[Row]):
        self.codes: dict[str, dict[str, int]] = {}
        place_value = 1
        for index, name in enumerate(inputs):
            values = sorted(
                row.category for row in frequent_categories if row.input == index
            )
            self.codes[name] = {
                value: digit * place_value for digit, value in enumerate(values, 1)
            }
            place_value *= len(values) + 1
        if place_value >= 2**63:
            raise ValueError("too many supported categories; raise the minimum share")

    def encode(self, examples: DataFrame) -> DataFrame:
        """Return checkpointed class counts per code combination; rare categories encode as null."""
        encoded_columns = [
            try_element_at(constant(codes, "MAP<STRING, BIGINT>"), col(name)).alias(
                name
            )
            for name, codes in self.codes.items()
        ]
        counts = aggregate(
            examples.select("classe", *encoded_columns),
            list(self.codes),
            **CLASS_COUNTS,
        )
        num_partitions = examples.sparkSession.sparkContext.defaultParallelism
        return scratch.checkpoint(counts.repartition(num_partitions, *self.codes))

    def decode(self, code: int) -> list[str]:
        """Return a pattern's conditions as ``feature=category`` strings, in feature order."""
        conditions = []
        for name, codes in reversed(self.codes.items()):
            value = next(
                (value for value in reversed(codes) if codes[value] <= code), None
            )
            if value is not None:
                conditions.append(f"{name}={value}")
                code -= codes[value]
        return conditions[::-1]


def _find_frequent_patterns(
    encoded: DataFrame, inputs: Sequence[str], support_filter: str
) -> list[Row]:
    """Collect the ``code`` and class counts of every frequent pattern, in two phases.

    Every subset of a frequent pattern is also frequent (the Apriori property), so each half of the
    features is mined separately first, and only the patterns found there are combined.
    """

    def collect_frequent(matches: DataFrame) -> list[Row]:
        return (
            aggregate(matches, ["code"], **CLASS_SUMS).filter(support_filter).collect()
        )

    first_half = inputs[: len(inputs) // 2]
    second_half = inputs[len(inputs) // 2 :]
    jobs = (
        partial(collect_frequent, _explode_pattern_codes(encoded, half))
        for half in (first_half, second_half)
    )
    first_filter, second_filter = (
        is_in("code", (row.code for row in patterns))
        for patterns in run_concurrently(encoded.sparkSession, *jobs)
    )
    prefixes = (
        _explode_pattern_codes(encoded, first_half)
        .filter(first_filter)
        .withColumnRenamed("code", "start")
    )
    candidates = assign(
        _explode_pattern_codes(prefixes, second_half).filter(second_filter),
        code="start + code",
    )
    return collect_frequent(candidates.filter("code > 0"))


def _explode_pattern_codes(encoded: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Explode each row into one row per matching pattern over ``inputs``, identified by ``code``."""
    matches = assign(encoded, code="0L")
    for column in map(quoted, inputs):
        codes_expr = f"IF({column} IS NULL, array(code), array(code, code + {column}))"
        matches = assign(matches, code=f"explode({codes_expr})")
    return matches


def _class_sizes(examples: DataFrame) -> dict[str, int]:
    (sizes,) = aggregate(examples, **CLASS_COUNTS).collect()
    return sizes.asDict()


def _category_counts(examples: DataFrame, inputs: Sequence[str]) -> DataFrame:
    unpivoted = examples.selectExpr(
        "classe", f"posexplode({categories(inputs)}) AS (input, category)"
    )
    return aggregate(unpivoted, ["input", "category"], **CLASS_COUNTS)
