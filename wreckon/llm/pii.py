"""Detect and redact personally identifiable information (PII) by parsing around anchor matches.

A single Aho-Corasick pass finds anchors: at-signs, schemes, digits and identifier keywords. Parsers
run only at these matches, so plain prose costs one automaton step per character. No shuffle is
required.
"""

from collections import defaultdict
from functools import cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wreckon.functions.sql import assign
from wreckon.llm.frames import append_computed_columns, apply_with_isolated_columns
from wreckon.llm.pii_parsers import ANCHORS, Span

# Kinds detected by format alone. The others need a context keyword or splitting from adjacent text.
BASE_KINDS = ("email", "ip", "card", "phone")
# Fallback matches on number format, reported only if no other kind matches the same number.
_BARE_KINDS = ("bare_phone", "bare_iban", "bare_account")
KINDS = (
    *BASE_KINDS,
    "spelled_email",
    "ipv6",
    "adjoined_card",
    "adjoined_phone",
    "local_phone",
    "login",
    "secret",
    "iban",
    "account",
    *_BARE_KINDS,
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Append a ``spans`` column with the ``(start, end, kind)`` of each PII match in ``text``.

    Offsets are in code points and ends are exclusive. Only spans of different kinds can overlap.
    Spans are sorted by start, with ties in ``KINDS`` order. A null or empty text has no spans.
    Rows are processed independently, and an existing ``spans`` column is replaced.
    """
    ddl = "spans array<struct<start: long, end: long, kind: string>>"
    return append_computed_columns(docs, lambda texts: [detect_spans(texts)], ddl)


def redact(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's tag. If an ``n_chars`` column exists, it
    is recomputed for redacted texts. No rows are dropped; other columns and null texts are
    unchanged.
    """

    def apply_redaction(df: DataFrame) -> DataFrame:
        updates = {"text": "coalesce(redacted, text)"}
        if "n_chars" in df.columns:
            length_sql = f"CAST(length(redacted) AS {dict(df.dtypes)['n_chars']})"
            updates["n_chars"] = f"coalesce({length_sql}, n_chars)"
        return assign(
            append_computed_columns(df, _redact_batch, "redacted string"), **updates
        )

    return apply_with_isolated_columns(docs, apply_redaction, "text", "n_chars")


@cache
def _build_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for parser, anchors in ANCHORS.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append(parser)
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def detect_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans for each text in a batch."""
    return [_expand_anchors(text) for text in pc.ascii_lower(texts).to_pylist()]


def _expand_anchors(text: str) -> list[Span]:
    parser_offsets, spans = defaultdict(int), []
    for last_index, (length, parsers) in _build_automaton().iter(text):
        start = last_index + 1 - length
        for parser in parsers:
            if start >= parser_offsets[parser]:
                parser_offsets[parser], new_spans = parser(
                    text, start, last_index + 1, parser_offsets[parser]
                )
                spans += new_spans
    matched_ends = {end for _, end, kind in spans if kind not in _BARE_KINDS}
    spans = [
        span
        for span in spans
        if span[2] not in _BARE_KINDS or span[1] not in matched_ends
    ]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _redact_batch(texts: pa.Array) -> list[list[str | None]]:
    """Return the redacted texts, with null for unchanged ones to avoid sending them to the JVM."""
    texts_with_spans = zip(texts, detect_spans(texts))
    return [
        [
            _replace_spans_with_tags(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
    ]


def _replace_spans_with_tags(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end, kind in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.rpartition('_')[2].upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
