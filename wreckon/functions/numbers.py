"""Number parsing and formatting. Unparseable input yields null instead of raising an error."""

from wreckon.functions.sql import case, let, literal
from wreckon.functions.text import full_match, trim

_PADDING = r"\p{IsWhite_Space}*+"
_DIGITS = "-?[0-9]{1,9}"
_NUMBER = rf"{_PADDING}{_DIGITS}(?:[,.][0-9]++)?{_PADDING}"

_SCALE = 20
_EXCESS_DIGITS = literal(rf"(?<=\.[0-9]{{{_SCALE - 1}}})0*+[1-9][0-9]*+")


def to_integer(value: str) -> str:
    """Parse an optional minus sign and 1-9 digits as an INT, ignoring surrounding whitespace."""
    is_single_digit = f"octet_length({value}) = 1 AND {value} >= '0' AND {value} <= '9'"
    return case(
        {
            f"{is_single_digit} OR {full_match(value, _DIGITS)}": f"CAST({value} AS INT)",
            full_match(
                value, _PADDING + _DIGITS + _PADDING
            ): f"CAST({trim(value)} AS INT)",
        }
    )


def to_number(value: str) -> str:
    """Parse a number as a DECIMAL, accepting a comma or a point before an optional fraction.

    A fraction that exceeds the scale is truncated and ends in 1 if any non-zero digit was dropped,
    so comparisons and rounding give the same result as at full precision.
    """
    normalized = _normalize_decimal_separator(value)
    truncated = f"regexp_replace({normalized}, {_EXCESS_DIGITS}, '1')"
    digits = f"IF(octet_length({value}) > {_SCALE}, {truncated}, {normalized})"
    return f"IF({full_match(value, _NUMBER)}, CAST({digits} AS DECIMAL(30, {_SCALE})), NULL)"


def to_double(value: str) -> str:
    """Parse a number in the format accepted by :func:`to_number` as the nearest DOUBLE."""
    return f"IF({full_match(value, _NUMBER)}, CAST({_normalize_decimal_separator(value)} AS DOUBLE), NULL)"


def whole(number: str) -> str:
    """Cast a decimal to INT; null if it has a fractional part."""
    return f"IF({number} = floor({number}), CAST({number} AS INT), NULL)"


def format_decimal(number: str, places: int) -> str:
    """Round a decimal half up and format it with exactly ``places`` digits after a decimal comma."""
    pattern = literal("0." + "0" * places)
    return f"replace(format_number(round({number}, {places}), {pattern}), '.', ',')"


def to_whole_number(value: str) -> str:
    """Apply :func:`to_number`, then :func:`whole`; plain integers skip the decimal arithmetic."""
    return f"IF({full_match(value, _DIGITS)}, CAST({value} AS INT), {let(to_number(value), whole)})"


def format_decimal_text(value: str, places: int) -> str:
    """Apply :func:`to_number`, then :func:`format_decimal`; only pad if no rounding is needed."""
    only_needs_padding = full_match(
        value, rf"(?!-0,0*\z)-?(?:0|[1-9][0-9]{{0,8}}),[0-9]{{1,{places}}}"
    )
    rounded = let(to_number(value), lambda number: format_decimal(number, places))
    return f"IF({only_needs_padding}, rpad({value}, instr({value}, ',') + {places}, '0'), {rounded})"


def _normalize_decimal_separator(value: str) -> str:
    return f"replace({trim(value)}, ',', '.')"
