"""Rule-based quality filtering with weak supervision, using only DataFrame operations.

Each rule votes or abstains, and :mod:`wreckon.llm.label_model` estimates its accuracy on the
corpus. A document is kept if it is more likely good than bad, so an article with a single anomaly
is retained where a filter that requires every rule to pass would drop it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wreckon.functions.sql import assign, names_where
from wreckon.llm.frames import apply_with_isolated_columns
from wreckon.llm.label_model import LabelingFunction, LabelModel, build_votes_sql
from wreckon.llm.text_measures import MEASURES, with_text_measures
from wreckon.sources import scratch

_REPETITIVE = "100 * n_repeat_words > 20 * n_words"
_FEW_SYMBOLS = "10 * (n_symbols + n_exclamations) < n_words"
_MOSTLY_LOWERCASE = (
    "8 * (n_nonletters - 1) < word_chars AND 5 * (n_capitals - 1) < word_chars"
)
_LEXICALLY_DIVERSE = (
    "(n_distinct >= least(n_words, 2 * sqrt(n_words)) AND 4 * n_echoes <= n_words)"
)
_PROSE = f"{_FEW_SYMBOLS} AND {_LEXICALLY_DIVERSE}"

# Hard filter: matching documents are rejected regardless of the votes.
BASE_FAILED = f"n_words < 10 OR {_REPETITIVE}"

RULES = {
    "repeated_passages": LabelingFunction(bad=_REPETITIVE),
    "repeated_lines": LabelingFunction(bad="10 * n_dup_lines > 3 * n_lines"),
    "few_distinct_words": LabelingFunction(
        bad=f"n_words >= 20 AND NOT {_LEXICALLY_DIVERSE}"
    ),
    "stutter": LabelingFunction(bad="4 * n_echoes > n_words"),
    "symbols": LabelingFunction(bad="10 * n_symbols > n_words"),
    "exclamations": LabelingFunction(bad="5 * n_exclamations > n_words"),
    "capitals": LabelingFunction(bad="2 * n_capitals > word_chars - n_nonletters"),
    "word_length": LabelingFunction(
        bad="word_chars < 2 * n_words OR word_chars > 12 * n_words"
    ),
    "clutter": LabelingFunction(bad="3 * (n_symbols + n_exclamations) > n_words"),
    "letters": LabelingFunction(
        bad="2 * n_nonletters > word_chars", good=f"{_MOSTLY_LOWERCASE} AND {_PROSE}"
    ),
    "function_words": LabelingFunction(
        bad="n_words >= 50 AND 100 * n_function < n_words",
        good=f"8 * n_function > n_words AND {_PROSE}",
    ),
    "sentences": LabelingFunction(
        bad="n_words >= 100 AND n_stops = 0",
        good=f"40 * n_stops > n_words AND {_PROSE}",
    ),
}


def judge(
    docs: DataFrame,
    rules: Mapping[str, LabelingFunction] = RULES,
    threshold: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Append the :func:`wreckon.llm.text_measures.with_text_measures` counts and quality columns.

    ``objections`` lists the rules that vote bad and ``quality`` is the posterior probability that
    the document is good. ``kept`` is true if ``quality >= threshold`` and ``base_failed`` is false.
    ``base_failed`` flags texts with fewer than ten words (including null or empty text) or with
    over 20% repeated words. Duplicate rows each contribute to the fit and are each scored. The
    output columns replace input columns of the same name.

    The counts are computed once and materialized to shared scratch storage. Set ``keep_text=False``
    to omit the text from both the materialized data and the result.
    """

    def with_quality_columns(df: DataFrame) -> DataFrame:
        votes_df = assign(with_text_measures(df), votes=build_votes_sql(rules))
        votes_df = scratch.materialize(votes_df if keep_text else votes_df.drop("text"))
        scored_df = assign(
            votes_df,
            objections=names_where(
                {name: f"votes[{i}] < 0" for i, name in enumerate(rules)}
            ),
            quality=LabelModel.fit(votes_df, rules).posterior(),
            base_failed=BASE_FAILED,
        )
        return assign(scored_df, kept=f"NOT base_failed AND quality >= {threshold}D")

    quality_columns = ("objections", "quality", "base_failed", "kept")
    return apply_with_isolated_columns(
        docs, with_quality_columns, "text", adds=(*MEASURES, *quality_columns)
    )


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Run :func:`judge` with ``options`` and return the kept rows with their original columns."""
    return apply_with_isolated_columns(
        docs, lambda df: judge(df, **options).filter("kept"), "text"
    )
