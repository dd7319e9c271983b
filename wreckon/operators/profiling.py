"""Column profiling over long-format data, with one ``coluna``/``valor`` row per cell."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wreckon.functions.sql import aggregate, case, is_in, quoted
from wreckon.functions.text import full_match, trim_column

# 2**15 registers give a standard error of 0.6 percent.
_HLL_BITS = 15

# A frequent-items sketch of this size has an error below 0.1 percent of the row count.
_TRACKED_VALUES = 3000

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` to long format, using ``keep`` as the identifier columns."""
    return df.unpivot(
        list(map(quoted, keep)), list(map(quoted, columns)), "coluna", "valor"
    )


def is_malformed(patterns: Mapping[str, str]) -> str:
    """Build a SQL predicate for trimmed values that do not match their column's pattern.

    The predicate is false for columns without a pattern.
    """
    columns_by_pattern: dict[str, list[str]] = {}
    for column, pattern in patterns.items():
        columns_by_pattern.setdefault(pattern, []).append(column)
    branches = {
        is_in("coluna", columns): f"NOT {full_match(trim_column('valor'), pattern)}"
        for pattern, columns in columns_by_pattern.items()
    }
    return case(branches, otherwise="FALSE")


def defect_counts(patterns: Mapping[str, str], weight: str = "1L") -> dict[str, str]:
    """Build SQL aggregates that count total, null, malformed and whitespace-padded values."""
    conditions = {
        "linhas": "TRUE",
        "nulos": "valor IS NULL",
        "formato_invalido": is_malformed(patterns),
        "com_espaco_nas_bordas": f"valor <> {trim_column('valor')}",
    }
    return {
        name: f"sum(IF({condition}, {weight}, 0))"
        for name, condition in conditions.items()
    }


def approx_distinct(cells_df: DataFrame) -> DataFrame:
    """Compute the exact non-null count and a HyperLogLog distinct count for each column."""
    return aggregate(
        cells_df,
        ["coluna"],
        valores="count(valor)",
        distintos_estimados=f"hll_sketch_estimate(hll_sketch_agg(valor, {_HLL_BITS}))",
    )


def approx_frequent(cells_df: DataFrame, share: float) -> DataFrame:
    """Find each column's non-null values with an estimated relative frequency of at least ``share``.

    Only one fixed-size sketch per task and column is shuffled, regardless of cardinality.
    """
    num_candidates = int(2 / share)
    max_tracked = max(_TRACKED_VALUES, 10 * num_candidates)
    sketches_df = aggregate(
        cells_df,
        ["coluna"],
        linhas="count(*)",
        top=f"approx_top_k(valor, {num_candidates}, {max_tracked})",
    )
    frequencies_df = sketches_df.selectExpr(
        "coluna", "inline(top) AS (valor, frequencia_estimada)", "linhas"
    )
    return frequencies_df.filter(
        f"valor IS NOT NULL AND frequencia_estimada >= {share}D * linhas"
    )


def approx_quantiles(cells_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles and the exact count, min and max for each numeric column."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    stats_df = aggregate(
        cells_df,
        ["coluna"],
        quantiles=f"percentile_approx(valor, array({fractions}), {_QUANTILE_ACCURACY})",
        valores="count(valor)",
        minimo="min(valor)",
        maximo="max(valor)",
    )
    quantiles_df = stats_df.selectExpr("*", "posexplode(quantiles) AS (place, valor)")
    percentile_sql = f"get(array({', '.join(map(str, percentiles))}), place)"
    return quantiles_df.selectExpr(
        "coluna",
        f"{percentile_sql} AS percentil",
        "valor",
        "valores",
        "minimo",
        "maximo",
    )
