"""Test that fast paths for common values match the full rules. Malformed strings are synthetic."""

import re
from itertools import product

import pytest

from tests.builders import make_dataframe, add_line_numbers, make_raw_row
from tests.support import collect_rows
from tests.test_functions import NUMERIC_STRINGS, TEXTS
from wreckon.accidents.standardization import audit, standardize
from wreckon.functions import dates, numbers, text
from wreckon.sources.dataset import Dataset
from wreckon.sources.tables import create_small_dataframe

JIT_METHOD_SIZE_LIMIT = 8000


def filter_values(spark, values, condition: str) -> list[str]:
    df = create_small_dataframe(
        spark, ({"value": value} for value in values), "value STRING"
    )
    return [row["value"] for row in collect_rows(df.filter(condition))]


@pytest.mark.parametrize("step", [standardize, audit])
def test_generated_code_stays_within_jit_method_size_limit(
    spark, config, awkward, capsys, step
):
    step(Dataset(spark, awkward).raw_rows(), config).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_numeric_fast_paths_match_full_conversion(spark):
    numeric_strings = [
        *NUMERIC_STRINGS,
        "-0,0",
        "-0,1",
        "0,0",
        "007,5",
        "1,25",
        "-12,3456789",
        "-0",
        "010",
    ]
    number_expr = numbers.to_number("value")
    expr_pairs = {numbers.to_whole_number("value"): numbers.whole(number_expr)} | {
        numbers.format_decimal_text("value", scale): numbers.format_decimal(
            number_expr, scale
        )
        for scale in (1, 8)
    }
    for fast_expr, full_expr in expr_pairs.items():
        assert (
            filter_values(spark, numeric_strings, f"NOT ({fast_expr} <=> {full_expr})")
            == []
        )


def test_all_clean_accepts_only_already_normalized_rows(spark):
    is_clean = text.all_clean(["'a b'", "NULL", "value", "''"])
    is_changed = f"value <> '' AND NOT ({text.tidy('value')} <=> value)"
    assert (
        filter_values(spark, [*TEXTS, "| ", " |"], f"{is_clean} AND {is_changed}") == []
    )
    assert filter_values(spark, ["Céu Claro", "Céu  Claro"], is_clean) == ["Céu Claro"]


def test_date_fast_path_matches_valid_dates_except_leap_day(spark):
    date_parts = product((0, 2024, 2025), range(14), range(33))
    date_strings = [f"{year:04}-{month:02}-{day:02}" for year, month, day in date_parts]
    matches_pattern = text.full_match("value", dates.NON_LEAP_DAY_DATE)
    is_mismatch = f"{matches_pattern} <> ({dates.to_date('value')} IS NOT NULL)"
    assert filter_values(spark, date_strings, is_mismatch) == ["2024-02-29"]


def test_standard_layout_labels_are_sorted_and_deduplicated(spark, config):
    layouts = list(product(("Reta", "Túnel", "Em Obras", "Aclive"), repeat=3))
    raw_rows = add_line_numbers(
        [make_raw_row(tracado_via=";".join(labels)) for labels in layouts]
    )
    standardized_df = standardize(
        make_dataframe(spark, "accident_rows", raw_rows), config
    ).sort("linha_origem")
    expected = [";".join(sorted(set(labels))) for labels in layouts]
    assert [row["tracado_via"] for row in collect_rows(standardized_df)] == expected
