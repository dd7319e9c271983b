"""Test scalar functions against Python reference implementations. Corrupted text is synthetic."""

import re
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest

from tests.awkward_data import (
    COMMON_EDGE_CASES,
    EDGE_CASES_BY_FIELD,
    NUMERIC_EDGE_CASES,
)
from tests.support import collect_rows
from wreckon.functions import dates, numbers, text
from wreckon.functions.ratios import percent
from wreckon.functions.sql import literal, project
from wreckon.schema import NULL_MARKERS
from wreckon.session import settings
from wreckon.sources.tables import create_small_dataframe
from wreckon.validation.cells import ParsedColumns, is_padded

SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
INVISIBLE_CHARS = "".join(map(chr, (0xA0, 0x200B, 0x200C, 0x200D, 0xFEFF, 9, 10, 13)))
ALPHABET = (
    "aN;é ÃºßÅ¨" * 3
    + SPACES
    + INVISIBLE_CHARS
    + "".join(map(chr, (0x1C, 0x301, 0x327, 0x212B, 0xFB01, 0x1F600)))
)
RANDOM = Random(1)
TEXTS = [
    *COMMON_EDGE_CASES[1:],
    *("".join(RANDOM.choices(ALPHABET, k=RANDOM.randint(1, 7))) for _ in range(3000)),
]
NUMERIC_STRINGS = [
    *NUMERIC_EDGE_CASES,
    *(f"\xa0{number}\n" for number in NUMERIC_EDGE_CASES),
    *COMMON_EDGE_CASES[1:],
    "-0," + "0" * 90 + "1",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    def evaluate_expr(build_expr, values):
        input_df = create_small_dataframe(
            spark, ({"value": value} for value in values), "value STRING"
        )
        result_df = project(
            input_df.repartition(1), "value", result=build_expr("value")
        )
        return {row["value"]: row["result"] for row in collect_rows(result_df)}

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expr


def collapse_whitespace(value):
    return re.sub(f"[{SPACES}]{{2,}}", " ", value)


def tidy(value):
    normalized = re.sub(
        f"[{INVISIBLE_CHARS}]+", " ", unicodedata.normalize("NFC", value)
    )
    return collapse_whitespace(normalized).strip(SPACES) or None


def fold(value):
    decomposed = unicodedata.normalize("NFKD", value.strip(SPACES).lower())
    return collapse_whitespace(
        "".join(c for c in decomposed if not unicodedata.combining(c))
    )


def components(value):
    return [token.strip(SPACES) for token in value.split(";") if token.strip(SPACES)]


def number(value, fraction="([,.][0-9]+)?"):
    trimmed = value.strip(SPACES)
    match = re.fullmatch("-?[0-9]{1,9}" + fraction, trimmed)
    return Decimal(trimmed.replace(",", ".")) if match else None


@pytest.mark.parametrize(
    ("function", "model"),
    [
        (text.tidy, tidy),
        (text.fold, fold),
        (text.components, components),
        (text.trim, lambda v: v.strip(SPACES)),
        (text.trim_column, lambda v: v.strip(SPACES)),
    ],
)
def test_text_functions_match_reference(evaluate, function, model):
    assert evaluate(function, [*TEXTS, None]) == {None: None} | {
        v: model(v) for v in TEXTS
    }


def test_is_plain_accepts_only_clean_values(evaluate):
    plain_values = [
        value for value, is_plain in evaluate(text.is_plain, TEXTS).items() if is_plain
    ]
    assert len(plain_values) > 100
    assert all(
        tidy(value) == value and value not in NULL_MARKERS for value in plain_values
    )


def test_spelling_variants_map_to_canonical_label(evaluate):
    labels = {"nao": "Rural", "ceu claro": "Céu Claro"}
    spellings = [
        "Não",
        "NÃO",
        "nao",
        "Rural",
        "rural",
        "Céu claro",
        "CEU  CLARO",
        "Sim",
        "céu",
        None,
    ]
    expected = {value: value and labels.get(fold(value), value) for value in spellings}
    assert evaluate(lambda value: text.by_fold(value, labels), spellings) == expected


def test_sql_literal_round_trips_special_characters(spark):
    edge_cases = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nend",
        "%_\\%",
        '"`',
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, edge_cases)).first()) == edge_cases
    )


def test_integer_parsing_matches_reference(evaluate):
    assert evaluate(numbers.to_integer, NUMERIC_STRINGS) == {
        v: number(v, fraction="") for v in NUMERIC_STRINGS
    }


@pytest.mark.parametrize("bound", [0, 2000])
def test_numeric_comparison_is_exact_at_any_decimal_scale(evaluate, bound):
    signs = evaluate(
        lambda value: f"signum({numbers.to_number(value)} - {bound})", NUMERIC_STRINGS
    )
    assert signs == {
        v: None if number(v) is None else number(v).compare(bound)
        for v in NUMERIC_STRINGS
    }


@pytest.mark.parametrize("places", [1, 8])
def test_format_decimal_rounds_half_up_without_negative_zero(evaluate, places):
    def format_expected(value):
        rounded = number(value).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
        return f"{rounded:zf}".replace(".", ",")

    actual = evaluate(
        lambda value: numbers.format_decimal(numbers.to_number(value), places),
        NUMERIC_STRINGS,
    )
    assert actual == {
        v: None if number(v) is None else format_expected(v) for v in NUMERIC_STRINGS
    }


def test_percent_rounds_half_up_at_any_magnitude(spark):
    pairs = [
        (1, 800),
        (29, 20000),
        (1, 3),
        (0, 5),
        (10**15 - 1, 8 * 10**17),
        (10**15, 8 * 10**17),
    ]
    df = create_small_dataframe(
        spark, ({"a": a, "b": b} for a, b in [*pairs, (1, 0)]), "a BIGINT, b BIGINT"
    )
    with localcontext(prec=60):
        expected = [
            float((Decimal(100 * a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for a, b in pairs
        ]
    percentages = collect_rows(project(df, pct=percent("a", "b", 2)))
    assert [row["pct"] for row in percentages] == [*expected, None]


def test_to_date_accepts_only_valid_dates_in_exact_format(evaluate):
    parsed = evaluate(
        dates.to_date,
        [*EDGE_CASES_BY_FIELD["data_inversa"], "2025-01-04\n", " 2025-01-04"],
    )
    valid_dates = (
        "2024-02-29",
        "0001-01-01",
        "1582-10-10",
        "2026-09-12",
        "2026-09-13",
        "9999-12-31",
        "2025-12-31",
    )
    actual = {
        value: parsed_date for value, parsed_date in parsed.items() if parsed_date
    }
    assert actual == {value: date.fromisoformat(value) for value in valid_dates}


def test_time_of_day_bucket_boundaries(evaluate):
    expected = {
        "00:00:00": "Madrugada",
        "05:59:59": "Madrugada",
        "06:00:00": "Manhã",
        "11:59:59": "Manhã",
        "12:00:00": "Tarde",
        "17:59:59": "Tarde",
        "18:00:00": "Noite",
        "23:59:59": "Noite",
        "24:00:00": None,
        "7:00:00": None,
        None: None,
    }
    assert (
        evaluate(lambda value: dates.clock_band(dates.to_hour(value)), expected)
        == expected
    )


def test_validator_parsed_columns_match_reference(spark):
    parsed_columns = ParsedColumns()
    exprs = {
        kind: getattr(parsed_columns, kind)("value")
        for kind in ("integer", "number", "components")
    }
    df = create_small_dataframe(
        spark, ({"value": value} for value in TEXTS + NUMERIC_STRINGS), "value STRING"
    )
    for row in collect_rows(
        project(parsed_columns.add_to(df), "value", padded=is_padded("value"), **exprs)
    ):
        value = row["value"]
        assert row["padded"] == (value != value.strip(SPACES))
        assert row["components"] == components(value)
        assert row["integer"] == number(value, fraction="")
        assert (row["number"] is None) == (number(value) is None)
        if row["number"] is not None:
            assert all(
                row["number"].compare(bound) == number(value).compare(bound)
                for bound in (-34, 0, 2000)
            )
