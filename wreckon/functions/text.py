"""Unicode-aware text functions."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

from wreckon.functions.sql import case, transform_array, let, literal, map_lookup, is_in
from wreckon.schema import NULL_MARKERS, MISSING, NO, YES

# No-break space, zero-width characters, byte order mark, tab and line breaks.
_INVISIBLE_RUN = literal(r"[\xa0\x{200b}-\x{200d}\x{feff}\t\r\n]+")
_SPACE_RUN = literal(r"\p{IsWhite_Space}{2,}")
_WITHOUT_EDGE_SPACES = literal(r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?")
_COMPONENT = literal(
    r"[^;\p{IsWhite_Space}]++(?:\p{IsWhite_Space}++[^;\p{IsWhite_Space}]++)*+"
)
_COMBINING_MARKS = literal(r"\p{M}+")

# Printable Latin-1 words separated by single spaces. Nearly every value matches and skips the
# slow path. The characters are listed individually so that Java matches them by table lookup.
_PRINTABLE = re.escape("".join(map(chr, (*range(0x21, 0x7F), *range(0xA1, 0x100)))))
_PLAIN_LATIN = f"(?:[{_PRINTABLE}]+ ?)++(?<! )"
_PLAIN_LETTERS = r"[!-~\xc0-\xff]++(?: [!-~\xc0-\xff]++)*+"
_NO_MARKER = rf"(?!(?:{'|'.join(map(re.escape, NULL_MARKERS))})\z)"

# Spark has no normalization function, but it bundles ICU, whose static methods SQL can call.
_NORMALIZER = literal("com.ibm.icu.text.Normalizer")


def as_read(value: str) -> str:
    """Convert exact null markers to null; other strings, even ``" NA "``, are unchanged."""
    return f"IF({is_in(value, NULL_MARKERS)}, NULL, {value})"


def trim(value: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only U+0020."""
    return f"regexp_extract({value}, {_WITHOUT_EDGE_SPACES}, 0)"


def trim_column(column: str) -> str:
    """Apply :func:`trim` to a column, with a fast path when both ends are visible ASCII."""
    ends = (column, f"substr({column}, -1)")
    is_trimmed = " AND ".join(f"{end} >= '!' AND {end} < '~'" for end in ends)
    return f"IF({is_trimmed}, {column}, {trim(column)})"


def empty_as_null(value: str) -> str:
    """Convert an empty string to null. Unlike ``nullif`` in a branch, evaluates ``value`` once."""
    return f"get(array_remove(array({value}), ''), 0)"


def is_plain(value: str) -> str:
    """Check for the common fast path: neither :func:`as_read` nor :func:`tidy` changes a value."""
    return full_match(value, _NO_MARKER + _PLAIN_LATIN)


def all_clean(values: Iterable[str]) -> str:
    """Check for the common fast path: :func:`tidy` changes none of the non-empty ``values``.

    Values are joined with pipes, so a leading or trailing space appears next to a delimiter.
    """
    joined = f"concat_ws('|', '', {', '.join(values)}, '')"
    return full_match(
        joined, f"(?>[{_PRINTABLE}]+)(?:(?<![|]) (?![|])[{_PRINTABLE}]+)*+"
    )


def tidy(value: str) -> str:
    """Apply NFC, replace invisible characters with spaces, collapse and trim; null if blank."""
    composed = f"java_method({_NORMALIZER}, 'compose', coalesce({value}, ''), FALSE)"
    visible = f"regexp_replace({composed}, {_INVISIBLE_RUN}, ' ')"
    collapsed = f"regexp_replace({visible}, {_SPACE_RUN}, ' ')"
    return empty_as_null(trim(collapsed))


def fold(value: str) -> str:
    """Build a comparison key that ignores case, accents, and surrounding or repeated whitespace."""
    decomposed = f"java_method({_NORMALIZER}, 'decompose', lower({trim(value)}), TRUE)"
    unaccented = f"regexp_replace({decomposed}, {_COMBINING_MARKS}, '')"
    return f"IF({value} IS NULL, NULL, regexp_replace({unaccented}, {_SPACE_RUN}, ' '))"


def by_fold(value: str, labels: Mapping[str, str]) -> str:
    """Look up a value's :func:`fold` key in ``labels``, falling back to the value itself.

    Common spellings are folded once up front, so most values need only an exact lookup.
    """
    fallback = let(
        value, lambda text: f"coalesce({map_lookup(fold(text), labels)}, {text})"
    )
    return f"coalesce({map_lookup(value, build_spelling_map(labels))}, {fallback})"


def build_spelling_map(labels: Mapping[str, str]) -> dict[str, str]:
    """Precompute :func:`by_fold` for each label's original, lowercase and capitalized spelling."""
    spelling_map = {}
    for label in (*labels.values(), YES, NO):
        for spelling in (label, label.lower(), label.capitalize()):
            if re.fullmatch(_PLAIN_LETTERS, spelling):
                decomposed = unicodedata.normalize("NFKD", spelling.lower())
                key = "".join(
                    char for char in decomposed if not unicodedata.combining(char)
                )
                spelling_map[spelling] = labels.get(key, spelling)
    return spelling_map


def full_match(value: str, pattern: str) -> str:
    """Check whether all of ``value``, including any trailing newline, matches ``pattern``."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {literal(anchored)})"


def split_and_trim(value: str) -> str:
    """Split on ``;`` and trim each item, keeping blank items."""
    return transform_array(f"split({value}, ';')", trim)


def components(value: str) -> str:
    """Split on ``;`` and trim each item, dropping blank items."""
    return f"regexp_extract_all({value}, {_COMPONENT}, 0)"


def fill_missing_label(value: str) -> str:
    """Cast a value to a category string, using the missing label if it is null or empty."""
    return f"IF(CAST({value} AS STRING) <> '', CAST({value} AS STRING), {literal(MISSING)})"


def yes_no(condition: str) -> str:
    """Convert a condition to a yes/no label, treating null as no."""
    return f"IF({condition}, {literal(YES)}, {literal(NO)})"


def abbreviate(value: str, width: int) -> str:
    """Truncate to ``width`` characters with an ellipsis for display; null becomes a placeholder."""
    return case(
        {f"{value} IS NULL": "'(vazio)'", f"length({value}) <= {width}": value},
        otherwise=f"concat(left({value}, {width - 1}), '…')",
    )
