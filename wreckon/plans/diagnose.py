"""Profile the raw data before cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wreckon.accidents import diagnosis
from wreckon.config import Config, RawField
from wreckon.functions.sql import is_in
from wreckon.session import run_concurrently
from wreckon.sources import files, scratch
from wreckon.sources.tables import collect_records, require_columns, write_tables

_LINEAGE_COLUMNS = ("linha_origem", "arquivo", "arquivo_origem", "recebido_em")


def run(raw_df: DataFrame, config: Config, output_dir: str) -> DataFrame:
    """Write ``columns.json``, ``column_profile``, ``category_frequencies`` and ``summary.json``.

    Returns the column profile. If the input lacks a field, only the column comparison is written.
    The raw rows are read four times.
    """
    spark = raw_df.sparkSession
    data_dictionary = config.dictionary
    expected_columns = [field.name for field in data_dictionary]
    files.write_json(
        spark,
        f"{output_dir}/columns.json",
        {
            "ausentes": [
                name for name in expected_columns if name not in raw_df.columns
            ],
            "extras": [
                name
                for name in raw_df.columns
                if name not in (*expected_columns, *_LINEAGE_COLUMNS)
            ],
        },
    )
    require_columns(raw_df, ("linha_origem", *expected_columns), "the raw input")

    (profile_df, date_age_stats), key_summary, conflicts = run_concurrently(
        spark,
        lambda: _profile_cells(raw_df, data_dictionary, output_dir),
        lambda: summarize_by_key(raw_df),
        lambda: collect_records(diagnosis.find_key_conflicts(raw_df), by="coluna"),
    )
    summary = key_summary | {
        "conflitos_de_chave": conflicts,
        "datas_e_idades": date_age_stats,
    }
    files.write_json(spark, f"{output_dir}/summary.json", summary)
    return profile_df


def _profile_cells(
    raw_df: DataFrame, data_dictionary: Sequence[RawField], output_dir: str
) -> tuple[DataFrame, dict]:
    categorical_columns = diagnosis.categorical(data_dictionary)
    counted_columns = sorted({*categorical_columns, *diagnosis.DATE_AND_AGE_FIELDS})
    value_counts_df = scratch.materialize(
        diagnosis.compute_value_counts(raw_df, counted_columns)
    )
    category_counts_df = value_counts_df.filter(is_in("coluna", categorical_columns))
    output_tables, (date_age_stats,) = run_concurrently(
        raw_df.sparkSession,
        lambda: write_tables(
            output_dir,
            column_profile=diagnosis.profile_columns(
                raw_df, data_dictionary, value_counts_df, counted_columns
            ),
            category_frequencies=diagnosis.category_frequencies(
                category_counts_df, raw_df.count()
            ),
        ),
        lambda: collect_records(diagnosis.profile_dates_and_ages(value_counts_df)),
    )
    return output_tables["column_profile"], date_age_stats


def summarize_by_key(raw_df: DataFrame) -> dict:
    """Summarize grain, exact duplicates and victim totals from single-pass key statistics."""
    key_stats = diagnosis.compute_key_stats(raw_df).toArrow()
    key_stats_df = raw_df.sparkSession.createDataFrame(key_stats)
    return {
        "granularidade": collect_records(diagnosis.profile_grain(raw_df, key_stats_df))[
            0
        ],
        "duplicatas_exatas": key_stats.select(["grupos", "duplicatas"]).to_pylist()[0],
        "somas_de_vitimas": collect_records(
            diagnosis.measure_victim_overcount(raw_df, key_stats_df)
        ),
    }
