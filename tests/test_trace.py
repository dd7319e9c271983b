"""Test that tracing violations shuffles only hashes and lineage columns, never full raw rows."""

import pytest

from tests.builders import make_dataframe, add_line_numbers, make_raw_row
from tests.support import collect_rows
from wreckon.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from wreckon.plans import trace
from wreckon.queries.validation import LIMITS
from wreckon.schema import RAW_FIELDS
from wreckon.session import settings
from wreckon.sources.tables import create_small_dataframe
from wreckon.validation.rules import Rulebook


@pytest.mark.parametrize("limit", [0, DEFAULT_BROADCAST_LIMIT], ids=["many", "few"])
def test_violations_are_traced_without_shuffling_raw_fields(
    spark, config, tmp_path, shuffled_columns, limit
):
    padded_id_row = make_raw_row(id=" 100", arquivo_origem="abril.csv")
    raw_rows = add_line_numbers(
        [
            make_raw_row(id="7"),
            make_raw_row(),
            make_raw_row(arquivo_origem="maio.csv"),
            padded_id_row,
        ]
    )
    violation = {"id": "100", "regra": "E006", "valores": ["100"]}
    violations_df = create_small_dataframe(
        spark, [violation], "id STRING, regra STRING, valores ARRAY<STRING>"
    )
    raw_df = make_dataframe(spark, "accident_rows", raw_rows)
    rulebook = Rulebook(config, LIMITS)
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        (lineage,) = collect_rows(
            trace.run(violations_df, raw_df, rulebook, str(tmp_path))
        )
    assert (lineage["linhas_mantidas"], lineage["primeira_linha"]) == (2, 4)
    assert lineage["arquivos"] == ["abril.csv", "janeiro.csv"]
    assert shuffled_columns.isdisjoint(RAW_FIELDS)
