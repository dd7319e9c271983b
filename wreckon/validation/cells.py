"""Validator-specific SQL expressions for checking and parsing raw string values."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wreckon.config import ColumnSpec
from wreckon.functions.sql import array, assign, let, literal, quoted

# Required format for non-empty values of each numeric type.
TYPE_PATTERNS = {"inteiro": "-?[0-9]++", "decimal": "-?[0-9]++(?:,[0-9]++)?"}

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_PADDED_PATTERN = literal(
    rf"(?s)\A(?:{_WHITESPACE_PATTERN}|.*+(?<={_WHITESPACE_PATTERN}))"
)
_BLANK_PATTERN = literal(rf"\A{_WHITESPACE_PATTERN}*+\z")
_PLAIN_INTEGER_PATTERN = literal(r"\A-?[0-9]{1,9}\z")
_PLAIN_NUMBER_PATTERN = literal(r"\A-?[0-9]{1,9}(?:,[0-9]{1,17})?\z")
_INTEGER_PATTERN = literal(
    rf"\A{_WHITESPACE_PATTERN}*+(-?[0-9]{{1,9}}){_WHITESPACE_PATTERN}*+\z"
)
_NUMBER_PATTERN = literal(
    rf"\A{_WHITESPACE_PATTERN}*+(-?[0-9]{{1,9}}(?:[,.][0-9]++)?){_WHITESPACE_PATTERN}*+\z"
)
_COMPONENT_PATTERN = literal(
    rf"[^;{_WHITESPACE_PATTERN}](?:[^;]*[^;{_WHITESPACE_PATTERN}])?"
)
_DATE_PATTERN = literal(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
_TIME_PATTERN = literal(r"\A[0-2][0-9]:[0-5][0-9]:[0-5][0-9]\z")

# Replace a nonzero remainder after 17 decimal places with a single 1 so range checks stay exact.
_EXCESS_DECIMALS_PATTERN = literal(r"([,.][0-9]{17})0*+[1-9][0-9]*+")


def is_empty(column: str) -> str:
    """Build a predicate for null or empty strings, which are treated as the same value."""
    return f"(coalesce({quoted(column)}, '') = '')"


def is_non_empty(column: str) -> str:
    """Build a predicate for values that are neither null nor empty."""
    return f"(NOT {is_empty(column)})"


def is_blank(column: str) -> str:
    """Build a predicate for null, empty or whitespace-only values."""
    return f"({quoted(column)} IS NULL OR {quoted(column)} RLIKE {_BLANK_PATTERN})"


def is_padded(column: str) -> str:
    """Build a predicate for values with leading or trailing whitespace."""
    return f"({quoted(column)} RLIKE {_PADDED_PATTERN})"


def fails_pattern(column: str, pattern: str) -> str:
    """Build a predicate for non-empty values that do not fully match ``pattern``."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({is_non_empty(column)} AND {quoted(column)} NOT RLIKE {anchored})"


def equals_label(column: str, label: str) -> str:
    """Build a null-safe equality check against ``label``; null values yield false."""
    return f"({quoted(column)} <=> {literal(label)})"


def is_well_formed(columns: Sequence[ColumnSpec]) -> str:
    """Build a predicate that validates the format of a whole row with a single regex match.

    A matching row has no padded, mistyped or out-of-domain values, and no empty required values.
    """
    row = f"array_join({array(quoted(column.name) for column in columns)}, '\\n', '')"
    pattern = r"\A" + r"\n".join(map(_build_valid_cell_pattern, columns)) + r"\z"
    return f"({row} RLIKE {literal(pattern)})"


class ParsedColumns:
    """Typed columns parsed from raw strings, computed once per row and shared across rules.

    Each parsing method returns the name of a column that :meth:`add_to` will add. That column is
    null where the value cannot be parsed.
    """

    def __init__(self) -> None:
        self._expressions: dict[str, str] = {}

    def absence(self, column: str) -> str:
        """Flag null or empty values."""
        return self._define(column, "absence", is_empty(column))

    def integer(self, column: str) -> str:
        """Parse an optional minus sign and up to nine digits, ignoring surrounding whitespace."""
        value = quoted(column)
        trimmed = let(
            f"regexp_extract({value}, {_INTEGER_PATTERN}, 1)", _null_if_unmatched
        )
        digits = f"IF({_matches_pattern(column, _PLAIN_INTEGER_PATTERN)}, {value}, {trimmed})"
        return self._define(column, "integer", f"CAST({digits} AS BIGINT)")

    def number(self, column: str) -> str:
        """Parse a number, accepting a comma or a point as the optional decimal separator."""
        value = quoted(column)
        truncated = f"regexp_replace(regexp_extract({value}, {_NUMBER_PATTERN}, 1), {_EXCESS_DECIMALS_PATTERN}, '$11')"
        digits = f"IF({_matches_pattern(column, _PLAIN_NUMBER_PATTERN)}, {value}, {let(truncated, _null_if_unmatched)})"
        number_sql = f"CAST(replace({digits}, ',', '.') AS DECIMAL(28, 18))"
        return self._define(column, "number", number_sql)

    def date(self, column: str) -> str:
        """Parse a valid date in strict yyyy-MM-dd format."""
        value = quoted(column)
        date_sql = f"IF({value} RLIKE {_DATE_PATTERN}, try_cast({value} AS DATE), NULL)"
        return self._define(column, "date", date_sql)

    def hour(self, column: str) -> str:
        """Extract the hour from a valid time in strict HH:mm:ss format."""
        value = quoted(column)
        hour_sql = f"IF({value} RLIKE {_TIME_PATTERN} AND {value} < '24', CAST(left({value}, 2) AS INT), NULL)"
        return self._define(column, "hour", hour_sql)

    def components(self, column: str) -> str:
        """Split a semicolon-delimited value into trimmed, non-blank components."""
        components_sql = (
            f"regexp_extract_all({quoted(column)}, {_COMPONENT_PATTERN}, 0)"
        )
        return self._define(column, "components", components_sql)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add all parsed columns registered so far to ``df``."""
        return assign(df, **self._expressions)

    def _define(self, column: str, kind: str, expression: str) -> str:
        name = f"_{kind}_of_{column}"
        self._expressions[name] = expression
        return quoted(name)


def _build_valid_cell_pattern(column: ColumnSpec) -> str:
    """Build a regex for valid values. It never matches a line feed, so it cannot span columns."""
    if column.kind in TYPE_PATTERNS:
        value_pattern = TYPE_PATTERNS[column.kind]
    elif column.kind == "categoria" and column.domain is not None:
        labels = [label for label in column.domain if re.fullmatch(r"\S(.*\S)?", label)]
        value_pattern = (
            "|".join(map(re.escape, sorted(labels, key=len, reverse=True))) or "(?!)"
        )
    else:
        value_pattern = rf"(?!{_WHITESPACE_PATTERN})[^\n]+(?<!{_WHITESPACE_PATTERN})"
    return f"(?>{value_pattern}|)" if column.nullable else f"(?>{value_pattern})"


def _matches_pattern(column: str, pattern: str) -> str:
    return f"(({quoted(column)} RLIKE {pattern}) IS TRUE)"


def _null_if_unmatched(extracted: str) -> str:
    return f"IF({extracted} = '', NULL, {extracted})"
