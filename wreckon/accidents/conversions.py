"""Report dates, times and numbers that fail conversion and become null during cleaning."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from wreckon.accidents.standardization import standardize
from wreckon.config import Config
from wreckon.functions.dates import NON_LEAP_DAY_DATE, TIME, to_date, to_hour
from wreckon.functions.numbers import to_integer, to_number, whole
from wreckon.functions.sql import case, let, literal, project
from wreckon.functions.text import full_match
from wreckon.operators.joins import union_all
from wreckon.operators.profiling import melt
from wreckon.operators.rollup import first_rows
from wreckon.schema import NULL_MARKERS, INDICATORS

LINEAGE_COLUMNS = ("linha_origem", "arquivo_origem")

# Map each field to its conversion function and failure reason.
_ACCIDENT_CONVERSIONS = {
    "data_inversa": (to_date, "data_invalida"),
    "horario": (to_hour, "horario_invalido"),
    "br": (lambda value: let(to_number(value), whole), "inteiro_invalido"),
    **dict.fromkeys(("km", "latitude", "longitude"), (to_number, "numero_invalido")),
}
_PERSON_CONVERSIONS = dict.fromkeys(
    ("idade", *INDICATORS), (to_integer, "inteiro_invalido")
)

# Formats that always convert successfully; the other fields use a plain numeric pattern.
_FAST_PATH_PATTERNS = {
    "data_inversa": NON_LEAP_DAY_DATE,
    "horario": TIME,
    "br": "[0-9]{1,9}",
}


def may_fail_conversion() -> str:
    """Build a SQL predicate for raw rows whose accident attributes may fail conversion.

    It matches few rows and may include false positives, but never misses a failure.
    """
    null_pattern = "|".join(map(re.escape, NULL_MARKERS))
    column_exprs = ", ".join(f"coalesce({name}, '')" for name in _ACCIDENT_CONVERSIONS)
    patterns = (
        _FAST_PATH_PATTERNS.get(name, "-?[0-9]{1,9}(?:,[0-9]+)?")
        for name in _ACCIDENT_CONVERSIONS
    )
    valid_row_pattern = ";".join(
        f"(?:{pattern}|{null_pattern})" for pattern in patterns
    )
    return "NOT " + full_match(f"concat_ws(';', {column_exprs})", valid_row_pattern)


def find_conversion_failures(
    retained_rows: DataFrame, person_rows: DataFrame, config: Config
) -> DataFrame:
    """Return each accident or person value that fails conversion, with its first source row.

    ``retained_rows`` are raw rows of retained accidents and must include all those matching
    :func:`may_fail_conversion`. ``person_rows`` holds the standardized first row of each person
    in those accidents.
    """
    standardized = standardize(
        project(retained_rows, *LINEAGE_COLUMNS, "id", *_ACCIDENT_CONVERSIONS), config
    )
    accident_failures = first_rows(
        _find_failed_values(standardized, _ACCIDENT_CONVERSIONS, "id"),
        ["id", "coluna"],
        "linha_origem",
        (*LINEAGE_COLUMNS, "valor_original", "motivo"),
    )
    return project(
        union_all(
            accident_failures,
            _find_failed_values(person_rows, _PERSON_CONVERSIONS, "id", "pesid"),
        ),
        "linha_origem",
        "coluna",
        "arquivo_origem",
        "id",
        "pesid",
        "valor_original",
        "motivo",
    )


def _find_failed_values(
    rows: DataFrame, conversions: Mapping[str, tuple[Callable, str]], *keys: str
) -> DataFrame:
    reason_expr = case(
        {
            f"coluna = {literal(name)} AND {convert('valor')} IS NULL": literal(reason)
            for name, (convert, reason) in conversions.items()
        }
    )
    unpivoted = melt(rows, list(conversions), keep=(*LINEAGE_COLUMNS, *keys)).filter(
        "valor IS NOT NULL"
    )
    checked = project(
        unpivoted,
        *LINEAGE_COLUMNS,
        *keys,
        "coluna",
        valor_original="valor",
        motivo=reason_expr,
    )
    return checked.filter("motivo IS NOT NULL")
