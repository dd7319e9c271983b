"""Test that approximate profiles stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import collect_by_key, run_sql
from wreckon.accidents.diagnosis import NUMERIC_FIELDS, PERCENTILES, PERSON_KEY, ROW_KEY
from wreckon.queries import diagnosis, shared_sql
from wreckon.schema import RAW_FIELDS


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(folder):
    numeric_columns_sql = shared_sql.expand_template(
        f"({shared_sql.number('@')})::VARCHAR AS number_@", NUMERIC_FIELDS
    )
    return run_sql(
        f"WITH {shared_sql.raw()} SELECT {shared_sql.RAW_FIELDS_SQL}, {numeric_columns_sql} FROM raw",
        folder,
    )


def test_approx_distinct_counts_are_within_error_bounds(spark, folder, rows):
    values_by_column = {
        name: [row[name] for row in rows if row[name] is not None]
        for name in RAW_FIELDS
    }
    for name, key_columns in (("pares", PERSON_KEY), ("combinacoes", ROW_KEY)):
        values_by_column[name] = [tuple(map(row.get, key_columns)) for row in rows]
    estimates = collect_by_key(
        diagnosis.approx_distinct_profile(spark, folder), "coluna"
    )
    assert estimates.keys() == values_by_column.keys()
    for name, values in values_by_column.items():
        exact_count = len(set(values))
        assert estimates[name]["valores"] == len(values)
        assert abs(estimates[name]["distintos_estimados"] - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_approx_frequent_values_are_within_error_bounds(spark, config, folder, rows):
    non_categorical = [
        field.name for field in config.dictionary if not field.categorical
    ]
    exact_counts = Counter(
        (name, row[name])
        for row in rows
        for name in non_categorical
        if row[name] is not None
    )
    estimates = collect_by_key(
        diagnosis.approx_frequent_values(spark, folder), "coluna", "valor"
    )
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= estimates.keys()
    for key, row in estimates.items():
        assert row["linhas"] == len(rows) and exact_counts[key] >= 0.005 * len(rows)
        assert abs(row["frequencia_estimada"] - exact_counts[key]) <= 0.005 * len(rows)


def test_approx_quantiles_are_within_error_bounds(spark, folder, rows):
    estimates = collect_by_key(
        diagnosis.approx_numeric_quantiles(spark, folder), "coluna", "percentil"
    )
    assert len(estimates) == (len(NUMERIC_FIELDS) * len(PERCENTILES) if rows else 0)
    for (name, percentile), row in estimates.items():
        values = sorted(
            float(raw_row[f"number_{name}"])
            for raw_row in rows
            if raw_row[f"number_{name}"]
        )
        assert row["valores"] == len(values)
        assert (row["minimo"], row["maximo"]) == (values[0], values[-1])
        assert (
            bisect_left(values, row["valor"])
            <= (percentile / 100 + 0.002) * len(values) + 1
        )
        assert (
            bisect_right(values, row["valor"])
            >= (percentile / 100 - 0.002) * len(values) - 1
        )
