"""License detection by n-gram diagonal voting, implemented with DataFrame operations.

Document word n-grams are joined to template n-grams by hash. Each hit votes for a diagonal: its
document position minus its template position. A verbatim copy puts all its votes on one diagonal,
while each inserted or deleted word shifts the remaining votes to an adjacent one, so nearby
diagonals are merged into spans before verification.

The templates are broadcast, so only hits are shuffled, keyed by their source row.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from wreckon.functions.sql import (
    aggregate,
    array,
    assign,
    compute_once,
    literal,
    project,
    struct,
)
from wreckon.llm.frames import TEXT, apply_with_isolated_columns
from wreckon.llm.license_templates import TEMPLATES, LicenseTemplate
from wreckon.sources import scratch
from wreckon.sources.tables import create_small_dataframe

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MAX_TEMPLATE_WORDS = 200_000

# Allow one diagonal of drift per _WORDS_PER_DRIFT template words; shorter templates must match exactly.
_WORDS_PER_DRIFT, _MAX_DRIFT = 8, 8


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Scan documents for licenses, replacing ``text`` with ``n_words`` and the verified ``spans``.

    Each span has ``first_word`` and ``last_word`` (zero-based, inclusive), ``template`` (an index
    into ``templates``), ``label`` and ``similarity``. Similarity is the number of words matched in
    order, divided by the greater of the span and template lengths. Templates under eight words
    must match exactly. Spans are sorted by their fields and may overlap. Null or empty text has no
    words and no spans. Rows are processed independently regardless of their IDs, and output
    columns replace input columns of the same name.
    """
    template_ngrams, ngram_sizes = _build_template_ngrams(docs.sparkSession, templates)

    def with_spans(df: DataFrame) -> DataFrame:
        passthrough_cols = {name: name for name in df.columns if name != "text"}
        df = project(
            compute_once(
                df, words=f"regexp_extract_all(lower({TEXT}), {literal(WORD)}, 0)"
            ),
            "words",
            row="monotonically_increasing_id()",
            input=struct(**passthrough_cols, n_words="bigint(size(words))"),
        )
        # Generated row IDs are only stable once written, so materialize rows and hits together.
        rows_and_hits = scratch.materialize(
            _match_ngrams(df, template_ngrams, ngram_sizes)
        )
        spans = _verify_bands(
            _merge_diagonals(rows_and_hits.filter("template IS NOT NULL")),
            min_similarity,
        )
        spans = aggregate(spans, ["row"], spans="sort_array(collect_list(span))")
        result_df = rows_and_hits.filter("input IS NOT NULL").join(spans, "row", "left")
        return result_df.selectExpr("input.*", "coalesce(spans, array()) AS spans")

    return apply_with_isolated_columns(
        docs, with_spans, "text", adds=("n_words", "spans")
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, set]:
    """Return all template n-grams and their distinct sizes. A short template yields one n-gram."""
    rows = []
    for template_idx, (label, text) in enumerate(templates):
        words = re.findall(WORD, text.lower())
        size = min(NGRAM_SIZE, len(words))
        drift = min(len(words) // _WORDS_PER_DRIFT, _MAX_DRIFT)
        template = dict(
            number=template_idx, label=label, length=len(words), size=size, drift=drift
        )
        rows += (
            {
                "template": template,
                "template_at": start,
                "expected": " ".join(words[start : start + size]),
            }
            for start in range(len(words) - size + 1)
            if words
        )
    if len(rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan with at most {MAX_TEMPLATE_WORDS} template words at a time"
        )
    ddl = (
        "template struct<number: int, label: string, length: int, size: int, drift: int>,"
        " template_at int, expected string"
    )
    return create_small_dataframe(spark, rows, ddl), {
        row["template"]["size"] for row in rows
    }


def _match_ngrams(
    df: DataFrame, template_ngrams: DataFrame, ngram_sizes: set[int]
) -> DataFrame:
    """Return one row per input row, plus one per matching pair of document and template n-grams."""
    shifted_words = ", ".join(
        f"slice(words, {offset + 1}, size(words))" for offset in range(NGRAM_SIZE)
    )
    windows = df.selectExpr(
        "row", "input", f"posexplode_outer(arrays_zip({shifted_words})) AS (at, run)"
    )
    word_exprs = [f"run.`{offset}`" for offset in range(NGRAM_SIZE)]
    hashes = (
        f"nvl2({word_exprs[n - 1]}, xxhash64({', '.join(word_exprs[:n])}), NULL)"
        for n in ngram_sizes
    )
    row_sentinel = "IF(coalesce(at, 0) = 0, 0L, NULL)"
    probes = windows.selectExpr(
        "*", f"posexplode({array([row_sentinel, *hashes])}) AS (probe, hash)"
    )
    words_match = (
        f"startswith(concat_ws(' ', {', '.join(word_exprs)}, ''), expected || ' ')"
    )
    joined_df = probes.filter("hash IS NOT NULL").join(
        broadcast(
            assign(template_ngrams, expected_hash="xxhash64(split(expected, ' '))")
        ),
        expr(f"hash = expected_hash AND probe > 0 AND {words_match}"),
        "left",
    )
    return project(
        joined_df.filter("probe = 0 OR template IS NOT NULL"),
        "row",
        "template",
        "template_at",
        "at",
        input="IF(probe = 0, input, NULL)",
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge diagonals within the template's drift tolerance into bands and collect their ``votes``."""
    diagonals = aggregate(
        assign(hits, diagonal="at - template_at"),
        ["row", "template", "diagonal"],
        votes="collect_list(struct(at, template_at))",
    )
    window_spec = "OVER (PARTITION BY row, template ORDER BY diagonal)"
    gaps = assign(
        diagonals, apart=f"diagonal - lag(diagonal) {window_spec} > template.drift"
    )
    bands = assign(gaps, band=f"count_if(apart) {window_spec}")
    return aggregate(
        bands,
        ["row", "template", "band"],
        votes="sort_array(flatten(collect_list(votes)))",
    )


def _verify_bands(bands: DataFrame, min_similarity: float) -> DataFrame:
    """Chain each band's votes in document and template order, and filter the spans by similarity."""
    added_words = (
        "least(template.size, vote.at - chain.at, vote.template_at - chain.template_at)"
    )
    extended_chain = struct(
        at="vote.at",
        template_at="vote.template_at",
        words=f"chain.words + {added_words}",
    )
    empty_chain = struct(at=str(-NGRAM_SIZE), template_at=str(-NGRAM_SIZE), words="0")
    chain = f"aggregate(votes, {empty_chain}, (chain, vote) -> IF({added_words} > 0, {extended_chain}, chain))"
    span_length = "chain.at + template.size - votes[0].at"
    span = struct(
        first_word="bigint(votes[0].at)",
        last_word="bigint(chain.at + template.size - 1)",
        template="template.number",
        label="template.label",
        similarity=f"chain.words / greatest(template.length, {span_length})",
    )
    meets_threshold = f"span.similarity >= IF(template.drift = 0, 1, {min_similarity}D)"
    return (
        assign(compute_once(bands, chain=chain), span=span)
        .filter(meets_threshold)
        .select("row", "span")
    )
