"""Test anchor-based PII detection against regexes. All addresses, cards and secrets are fake."""

import hashlib
import re

import pyarrow as pa
import pytest

from tests.llm.corpus import column, make_documents_df, generate_fuzz_texts
from tests.support import collect_by_key
from wreckon.llm import pii, queries

CARD = "4111111111111111"
OTHER_CARD = "5500005555555559"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(text)[::-1])
    )
    return (
        14 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(str([*luhn_terms]))) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def detect_pii(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for start, end, kind in pii.detect_spans(pa.array([text]))[0]
    ]


def test_base_kinds_match_reference_regexes():
    fragments = [
        *"@..  -+()_%aZé😀İ٣",
        "0",
        "1",
        "25",
        "255",
        "256",
        "0001",
        "1.2",
        "x.y",
        CARD,
        "+49",
    ]
    texts = generate_fuzz_texts(1, fragments, 20_000, 24)
    detected_kinds = set()
    for text, spans in zip(texts, pii.detect_spans(pa.array(texts))):
        assert [
            span for span in spans if span[2] in pii.BASE_KINDS
        ] == find_reference_spans(text), text
        detected_kinds |= {kind for _, _, kind in spans}
    assert detected_kinds >= set(pii.BASE_KINDS)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "ana [at] mail [dot] example",
            [("spelled_email", "ana [at] mail [dot] example")],
        ),
        ("from 2001:db8::8a2e:370:7334.", [("ipv6", "2001:db8::8a2e:370:7334")]),
        (
            f"{CARD} {OTHER_CARD}",
            [("adjoined_card", CARD), ("adjoined_card", OTHER_CARD)],
        ),
        ("4111 1111 1111 1111 12 2031", [("adjoined_card", "4111 1111 1111 1111")]),
        (
            "+1 (202) 555-0142 192.0.2.111",
            [("adjoined_phone", "+1 (202) 555-0142"), ("ip", "192.0.2.111")],
        ),
        ("Tel: (202) 555-0142.", [("local_phone", "(202) 555-0142")]),
        ("ftp://ana:hunter2@host/", [("login", "ana:hunter2")]),
        ('API_KEY = "0a1b2c3d4e5f"', [("secret", "0a1b2c3d4e5f")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 32 is",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("Account number: 0012-345678.", [("account", "0012-345678")]),
        ("(202) 555-0142 is mine", [("bare_phone", "(202) 555-0142")]),
        ("Ring (202-555-0142).", [("bare_phone", "202-555-0142")]),
        ("Ring +1 (202) 555-0142.", [("phone", "+1 (202) 555-0142")]),
        ("It is 987-65-4320.", [("bare_account", "987-65-4320")]),
        (
            "Pay to GB82 WEST 1234 5698 7654 32 now",
            [("bare_iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("DE89370400440532013000", [("bare_iban", "DE89370400440532013000")]),
    ],
)
def test_detects_additional_pii_from_context_and_format(text, expected):
    assert detect_pii(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "At 10:30:15 on 2024-01-05, version 1.2.3 cost 1,200.50.",
        "The hotel 1234567 and a token of thanks; password: unknown. Take account of 12 cases.",
        "IBAN GB82 WEST 1234 5698 7654 33, std::vector, @handle, a@b, 1 + 2",
        "Parts A-202-555-0142, 987-65-4320-7 and 1202-555-0142; hash 0DE89370400440532013000.",
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert detect_pii(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "1 ", "a@", "+1", ":", "token:", "tel ", "iban ", "de1", "de1 "]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert len(detect_pii(unit * 100_000)) <= 25_000


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = ["é ana@example.org, 192.0.2.1.", "1.2.3.4@example.org", "plain", "", None]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "7 AS n_chars", "'mine' AS redacted"
    )
    redacted_df = pii.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes and set(
        column(redacted_df, "redacted")
    ) == {"mine"}
    assert column(redacted_df, "text") == [
        "é [EMAIL], [IP].",
        "[EMAIL]",
        "plain",
        "",
        None,
    ]
    assert column(redacted_df, "n_chars") == [16, 7, 7, 7, 7]


def test_query_hashes_and_counts_base_spans(spark, supplied):
    findings = collect_by_key(queries.personal_data(spark, supplied), "doc_id")
    for doc_id, doc in collect_by_key(
        queries.table(spark, supplied, "documents"), "doc_id"
    ).items():
        spans = find_reference_spans(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert (
            findings[doc_id]["base_sha256"]
            == hashlib.sha256(serialized.encode()).hexdigest()
        )
        assert all(
            findings[doc_id][f"n_{kind}"] == serialized.count(kind)
            for kind in pii.BASE_KINDS
        )
