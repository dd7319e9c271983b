"""Analyze severity by time, weather and road conditions, if the base passes the quality gate."""

from pyspark.sql import DataFrame

from wreckon.accidents import severity
from wreckon.functions.sql import aggregate
from wreckon.schema import CLASS_COLUMN
from wreckon.session import run_concurrently
from wreckon.sources import files, scratch
from wreckon.sources.tables import (
    collect_records,
    require_columns,
    write_table,
    write_tables,
)
from wreckon.validation import gate
from wreckon.validation.rules import Rulebook


def run(
    base: DataFrame,
    rulebook: Rulebook | None,
    output_dir: str,
    min_group_size: int = severity.MIN_GROUP_SIZE,
) -> DataFrame:
    """Validate ``base``, then :func:`describe` it. Validation is skipped if ``rulebook`` is ``None``.

    A rejected base raises :class:`~wreckon.errors.BaseRejectedError` before anything is written.
    """
    gate_status = gate.enforce_gate(base, rulebook).status_global if rulebook else None
    return describe(base, gate_status, output_dir, min_group_size)


def describe(
    base: DataFrame,
    gate_status: str | None,
    output_dir: str,
    min_group_size: int = severity.MIN_GROUP_SIZE,
) -> DataFrame:
    """Write the severity tables and a ``summary.json`` with the ``verdict`` of the base's audit.

    Returns ``composition``, which has one partition per dimension. The other tables are
    ``class_distribution``, ``volume_series`` and ``category_comparison``.
    """
    spark = base.sparkSession
    require_columns(base, (CLASS_COLUMN, *severity.DIMENSIONS), "the analysed base")
    preaggregated_df = scratch.materialize(severity.preaggregate(base))
    class_shares_df = severity.compute_class_shares(preaggregated_df, min_group_size)
    row_counts_df = aggregate(
        preaggregated_df,
        linhas="coalesce(sum(acidentes), 0)",
        linhas_com_classe=f"coalesce(sum(IF({CLASS_COLUMN} <> '', acidentes, 0)), 0)",
    )
    composition_df, _, (summary,) = run_concurrently(
        spark,
        lambda: write_table(
            class_shares_df, f"{output_dir}/composition", partition_by=["dimensao"]
        ),
        lambda: write_tables(
            output_dir,
            class_distribution=severity.class_distribution(preaggregated_df),
            volume_series=severity.compute_volume_series(
                preaggregated_df, min_group_size
            ),
            category_comparison=severity.compare_categories(preaggregated_df),
        ),
        lambda: collect_records(row_counts_df),
    )
    summary |= {"status_global": gate_status, "minimo_grupo": min_group_size}
    files.write_json(spark, f"{output_dir}/summary.json", summary)
    return composition_df
