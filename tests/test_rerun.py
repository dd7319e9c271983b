"""Test that the determinism check reruns on the same rows in another order, without a shuffle."""

from tests.builders import make_dataframe, add_line_numbers, make_raw_row
from tests.support import collect_by_key, get_physical_plan, collect_rows
from wreckon.accidents import cleaning
from wreckon.plans import clean


def test_rerun_reorders_input_without_shuffle_and_writes_fingerprints(
    spark, config, tmp_path, monkeypatch
):
    raw_rows = add_line_numbers(
        [make_raw_row(mortos=str(int(index == 0))) for index in range(6)]
    )
    make_dataframe(spark, "accident_rows", raw_rows).coalesce(1).write.parquet(
        f"{tmp_path}/raw"
    )
    input_dfs, original_clean = [], cleaning.clean

    def clean_spy(df, run_config):
        input_dfs.append(df)
        return original_clean(df, run_config)

    monkeypatch.setattr(cleaning, "clean", clean_spy)
    runs_df = clean.check_determinism(
        spark.read.parquet(f"{tmp_path}/raw"), config, str(tmp_path)
    )

    assert not any("Exchange" in get_physical_plan(df) for df in input_dfs)
    line_numbers = [row["linha_origem"] for row in raw_rows]
    row_orders = [[row["linha_origem"] for row in collect_rows(df)] for df in input_dfs]
    assert sorted(row_orders) == [line_numbers, line_numbers[::-1]]
    for run_number, run in collect_by_key(runs_df, "execucao").items():
        fingerprint_rows = collect_rows(
            spark.read.parquet(f"{tmp_path}/run_{run_number}/fingerprint")
        )
        assert run["igual"]
        assert fingerprint_rows == [
            {"execucao": run_number, "linhas": 1, "exata": run["impressao_exata"]}
        ]
