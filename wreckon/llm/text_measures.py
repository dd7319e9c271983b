"""Structural text statistics computed entirely in Spark SQL."""

from functools import reduce
from string import ascii_lowercase, whitespace

from pyspark.sql import DataFrame

from wreckon.functions.sql import assign, inline, let, literal, is_in, struct
from wreckon.llm.frames import TEXT, columns_except

WORD = f"[^{whitespace}]+"
WINDOW = 5

# The most common function words in English, German, French, Spanish and Portuguese.
FUNCTION_WORDS = (
    "the",
    "be",
    "to",
    "of",
    "and",
    "that",
    "have",
    "with",
    "a",
    "in",
    "is",
    "it",
    "for",
    "der",
    "die",
    "das",
    "und",
    "den",
    "von",
    "zu",
    "mit",
    "ist",
    "le",
    "la",
    "les",
    "de",
    "des",
    "et",
    "un",
    "une",
    "en",
    "el",
    "los",
    "las",
    "que",
    "y",
    "por",
    "o",
    "os",
    "e",
    "do",
    "da",
    "em",
    "um",
)


def with_text_measures(docs: DataFrame) -> DataFrame:
    """Append the following bigint columns, all of which are 0 for null, empty or blank text.

    ============== ==========================================================================
    n_words        words delimited by ASCII whitespace
    word_chars     code points in words
    n_symbols      characters in ``#*$%&|<>``
    n_lines        non-blank lines
    n_dup_lines    non-blank lines that duplicate an earlier line
    n_repeat_words words covered by a repeated 5-gram, including its first occurrence
    n_echoes       words equal to the previous word
    n_distinct     distinct words
    n_function     words in ``FUNCTION_WORDS``
    n_nonletters   characters in words that are neither letters nor marks
    n_capitals     uppercase letters
    n_exclamations exclamation marks
    n_stops        full stops and question marks
    ============== ==========================================================================
    """
    steps = [
        *_INTERMEDIATE_COLUMNS,
        {f"_{name}": f"bigint({sql})" for name, sql in MEASURES.items()},
    ]
    temp_columns = [name for step in steps for name in step]
    df = docs.select(*columns_except(docs, *MEASURES, *temp_columns))
    df = reduce(lambda acc, step: assign(acc, **step), steps, df)
    # Use a generator; otherwise a filter on a count would inline its subexpressions into lambdas.
    counts = inline([struct(**{name: f"_{name}" for name in MEASURES})])
    return df.selectExpr("*", counts).drop(*temp_columns)


def _count_special_chars_sql(pattern: str) -> str:
    return (
        f"length(_unusual) - length(regexp_replace(_unusual, {literal(pattern)}, ''))"
    )


def _window_keys_sql() -> str:
    """Build SQL for one key per word window, sorted so that equal hashes are adjacent.

    Each key packs the window's hash into the high bits and its start index into the low bits.
    """
    shifted_hashes = " ^ ".join(
        f"shiftleft(_hashes[start + {offset}], {offset})" for offset in (2, WINDOW - 1)
    )
    start_hashes = f"slice(_hashes, 1, greatest(size(_hashes) - {WINDOW - 1}, 0))"
    key = f"coalesce(shiftleft(hash ^ {shifted_hashes}, 32) | start, 0)"
    return f"sort_array(transform({start_hashes}, (hash, start) -> {key}))"


def _repeated_words_sql() -> str:
    """Build SQL that counts the words in repeated windows, verifying hash matches word for word."""
    same_hash = "shiftright(get(_keys, at) ^ get(_keys, at - 1), 32) = 0"
    match_indices = f"filter(sequence(0, size(_keys)), at -> {same_hash})"
    candidate_keys = f"array_distinct(flatten(transform({match_indices}, at -> slice(_keys, at, 2))))"
    start = f"int(key & {2**31 - 1})"
    entry = struct(
        words=f"concat_ws(' ', slice(_words, {start} + 1, {WINDOW}))", start=start
    )

    def duplicate_starts_sql(sorted_windows: str) -> str:
        is_duplicate = " OR ".join(
            f"get({sorted_windows}, at {sign} 1).words = entry.words" for sign in "-+"
        )
        return (
            f"sort_array(filter({sorted_windows}, (entry, at) -> {is_duplicate}).start)"
        )

    def count_covered_words_sql(starts: str) -> str:
        gaps = f"transform({starts}, (start, at) -> least({WINDOW}, get({starts}, at + 1) - start))"
        return f"aggregate({gaps}, 0, (total, gap) -> total + gap)"

    return let(
        let(
            f"sort_array(transform({candidate_keys}, key -> {entry}))",
            duplicate_starts_sql,
        ),
        count_covered_words_sql,
    )


# Intermediate columns for the counts; each step depends on earlier ones. Most characters are a-z or
# whitespace, so these are stripped before the other character types are counted.
_INTERMEDIATE_COLUMNS = (
    {
        "_words": f"regexp_extract_all({TEXT}, {literal(WORD)}, 0)",
        "_lines": f"filter(split({TEXT}, '\\n'), line -> line RLIKE {literal(WORD)})",
        "_unusual": f"regexp_replace({TEXT}, {literal(f'[{ascii_lowercase}{whitespace}]+')}, '')",
    },
    {"_hashes": "transform(_words, word -> xxhash64(word))"},
    {"_keys": _window_keys_sql()},
)

MEASURES = {
    "n_words": "size(_words)",
    "word_chars": "length(concat_ws('', _words))",
    "n_symbols": _count_special_chars_sql(r"[#*$%&|<>]+"),
    "n_lines": "size(_lines)",
    "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
    "n_repeat_words": _repeated_words_sql(),
    "n_echoes": "size(filter(_hashes, (hash, at) -> hash = get(_hashes, at - 1)))",
    "n_distinct": "size(array_distinct(_hashes))",
    "n_function": f"size(filter(_words, word -> {is_in('word', FUNCTION_WORDS)}))",
    "n_nonletters": _count_special_chars_sql(r"[^\p{L}\p{M}]+"),
    "n_capitals": _count_special_chars_sql(r"\p{Lu}+"),
    "n_exclamations": _count_special_chars_sql("!+"),
    "n_stops": _count_special_chars_sql("[.?।。？]+"),
}
