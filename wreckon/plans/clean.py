"""Clean the raw data into the accident base table and write audit and reconciliation reports."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents import accounting, cleaning, conversions, standardization
from wreckon.config import Config
from wreckon.functions.sql import aggregate, assign, project
from wreckon.operators.duplicates import fingerprint_sql
from wreckon.operators.joins import union_all
from wreckon.operators.ranking import first_n, id_sort_keys
from wreckon.schema import RAW_FIELDS
from wreckon.session import run_concurrently
from wreckon.sources import delimited, files, scratch
from wreckon.sources.tables import (
    collect_records,
    require_columns,
    write_table,
    write_tables,
)


def run(raw_df: DataFrame, config: Config, output_dir: str) -> DataFrame:
    """Write ``base`` and its supporting tables, and return the base.

    The other outputs are ``persons``, ``quarantine``, ``fields_for_review``, ``audit``,
    ``conversion_failures``, ``layout_labels``, ``reconciliation``, ``before_after``,
    ``class_composition`` and ``summary.json``. The raw data is scanned six times.
    """
    require_columns(
        raw_df, ("linha_origem", "arquivo_origem", *RAW_FIELDS), "the raw input"
    )
    base, _ = run_concurrently(
        raw_df.sparkSession,
        lambda: _write_rollups(raw_df, config, output_dir),
        lambda: write_table(
            standardization.audit(raw_df, config), f"{output_dir}/audit"
        ),
    )
    _write_base_schema(raw_df.sparkSession, config, output_dir)
    return base


def run_trial(
    raw_df: DataFrame, config: Config, output_dir: str, first_rows: int
) -> DataFrame:
    """Clean only the first rows in file order (0 for all) into ``trial/base`` under ``output_dir``."""
    require_columns(raw_df, ("linha_origem", *RAW_FIELDS), "the raw input")
    sample_df = first_n(raw_df, "linha_origem", first_rows) if first_rows else raw_df
    return write_base(cleaning.clean(sample_df, config), config, f"{output_dir}/trial")


def check_determinism(raw_df: DataFrame, config: Config, output_dir: str) -> DataFrame:
    """Clean both the original and a reordered input, and compare the two outputs.

    Each run writes its ``base`` and ``fingerprint`` to a separate directory. The comparison uses
    the exact fingerprint, ``impressao_exata``; ``impressao`` is that value modulo 2**63.
    """

    def clean_and_fingerprint(run_number: int, input_df: DataFrame) -> DataFrame:
        run_dir = f"{output_dir}/run_{run_number}"
        base = write_base(cleaning.clean(input_df, config), config, run_dir)
        lines_df = project(base, line=delimited.line(base.columns))
        fingerprint_df = aggregate(
            lines_df,
            execucao=str(run_number),
            linhas="count(*)",
            exata=fingerprint_sql("line"),
        )
        return write_table(fingerprint_df, f"{run_dir}/fingerprint")

    fingerprint_dfs = run_concurrently(
        raw_df.sparkSession,
        lambda: clean_and_fingerprint(1, raw_df),
        lambda: clean_and_fingerprint(
            2, _reverse_batches(project(raw_df, *cleaning.BASE_SOURCE_COLUMNS))
        ),
    )
    return project(
        union_all(*fingerprint_dfs),
        "execucao",
        "linhas",
        impressao=f"CAST(exata % {2**63}BD AS BIGINT)",
        igual="min(struct(linhas, exata)) OVER () = max(struct(linhas, exata)) OVER ()",
        impressao_exata="exata",
    )


def compute_base_metrics(base: DataFrame) -> dict[str, int]:
    """Return the accident count, null date and time counts, and fingerprint modulo 2**63."""
    (metrics,) = collect_records(
        aggregate(
            assign(base, line=delimited.line(base.columns)),
            ocorrencias="count(*)",
            sem_data="count_if(data_inversa IS NULL)",
            sem_horario="count_if(horario IS NULL)",
            impressao_base=f"CAST({fingerprint_sql('line')} % {2**63}BD AS BIGINT)",
        )
    )
    return metrics


def write_base(base: DataFrame, config: Config, output_dir: str) -> DataFrame:
    """Write ``base`` and the description of its columns in ``base_schema.json``."""
    _write_base_schema(base.sparkSession, config, output_dir)
    return write_table(base, f"{output_dir}/base")


def sort_persons(persons_df: DataFrame) -> DataFrame:
    """Sort persons globally by ``id`` and then ``pesid``, both in numeric order."""
    return persons_df.sort(id_sort_keys("id", "pesid"))


def _reverse_batches(df: DataFrame) -> DataFrame:
    """Reverse the row order within each Arrow batch.

    This avoids a shuffle and keeps adjacent rows together for the rollup's map-side aggregation.
    """

    def reverse_rows(batches):
        for batch in batches:
            yield batch.take(np.arange(len(batch))[::-1])

    return df.mapInArrow(reverse_rows, df.schema)


def _write_rollups(raw_df: DataFrame, config: Config, output_dir: str) -> DataFrame:
    spark = raw_df.sparkSession
    summary_df, raw_counts_df, total_rows = run_concurrently(
        spark,
        lambda: scratch.materialize(cleaning.summarize(raw_df, config)),
        lambda: scratch.materialize(accounting.count_raw_rows(raw_df)),
        raw_df.count,
    )
    quarantined_ids = cleaning.get_quarantined_ids(summary_df)

    def write_base_and_reports() -> DataFrame:
        base = write_table(
            cleaning.build_base(summary_df, config), f"{output_dir}/base"
        )
        run_concurrently(
            spark,
            lambda: files.write_json(
                spark, f"{output_dir}/summary.json", compute_base_metrics(base)
            ),
            lambda: write_tables(
                output_dir,
                before_after=accounting.before_after(raw_counts_df, base, config),
                class_composition=accounting.class_composition(base),
            ),
        )
        return base

    def write_persons_and_flagged_rows() -> None:
        person_rows_df = cleaning.person_rows(
            raw_df, config, quarantined_ids, *conversions.LINEAGE_COLUMNS
        )
        persons_df, (quarantined_df, review_df, failure_candidates_df) = (
            run_concurrently(
                spark,
                lambda: scratch.materialize(person_rows_df),
                lambda: cleaning.extract_flagged_rows(raw_df, config, quarantined_ids),
            )
        )
        write_tables(
            output_dir,
            persons=sort_persons(cleaning.build_person_table(persons_df)),
            quarantine=quarantined_df,
            fields_for_review=review_df,
            conversion_failures=conversions.find_conversion_failures(
                failure_candidates_df, persons_df, config
            ),
        )

    def write_reconciliation_reports() -> None:
        write_tables(
            output_dir,
            reconciliation=accounting.reconciliation(
                raw_counts_df, total_rows, config, summary_df
            ),
            layout_labels=standardization.layout_labels(
                raw_counts_df, config, weight="linhas"
            ),
        )

    base, *_ = run_concurrently(
        spark,
        write_base_and_reports,
        write_persons_and_flagged_rows,
        write_reconciliation_reports,
    )
    return base


def _write_base_schema(spark: SparkSession, config: Config, output_dir: str) -> None:
    schema = {"formato": "parquet", "colunas": delimited.describe(config.columns)}
    files.write_json(spark, f"{output_dir}/base_schema.json", schema)
