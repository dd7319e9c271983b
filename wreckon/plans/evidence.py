"""Write traceable samples of real accidents showing what cleaning changed and why rollup is needed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wreckon.accidents import cleaning, diagnosis, evidence
from wreckon.accidents.standardization import filter_accidents
from wreckon.config import Config
from wreckon.functions.sql import aggregate, is_in, project
from wreckon.schema import RAW_FIELDS
from wreckon.session import run_concurrently
from wreckon.sources import scratch
from wreckon.sources.tables import (
    collect_records,
    require_columns,
    create_small_dataframe,
    write_table,
    write_tables,
)


def run(
    raw_df: DataFrame,
    config: Config,
    output_dir: str,
    ids: Sequence[str] | None = None,
    criteria: Sequence[str] = evidence.SAMPLE_CRITERIA,
) -> DataFrame:
    """Write before/after samples for ``ids``, or for one accident per known data quality issue.

    The outputs are ``before``, ``after``, ``changes`` and the returned summary ``picks``, plus
    ``inflated_raw`` and ``inflated_clean`` for the accident whose rows overcount deaths the most.
    Accidents are cleaned independently of each other, so only the sampled ones are cleaned here.
    """
    spark = raw_df.sparkSession
    require_columns(raw_df, ("linha_origem", *RAW_FIELDS), "the raw input")

    def resolve_sample_ids() -> dict[int, str]:
        if ids is None:
            return evidence.select_sample_ids(
                evidence.get_first_raw_rows(raw_df), criteria
            )
        return dict(enumerate(ids))

    sample_ids, overcounted = run_concurrently(
        spark,
        resolve_sample_ids,
        lambda: collect_records(diagnosis.find_most_overcounted_accident(raw_df)),
    )
    overcounted_ids = [record["id"] for record in overcounted]
    is_sampled = is_in("id", sample_ids.values())
    is_overcounted = is_in("id", overcounted_ids)

    is_selected_accident = is_in("accident", [*sample_ids.values(), *overcounted_ids])
    selection_filter = f"{is_selected_accident} OR {is_overcounted}"
    candidate_filter = f"{selection_filter} OR accident IS NULL"
    candidates_df = filter_accidents(
        raw_df, config, lambda keyed_df: keyed_df.filter(candidate_filter)
    )
    selected_df = scratch.materialize(candidates_df.filter(selection_filter))
    base = scratch.materialize(
        cleaning.clean(selected_df.filter(is_selected_accident), config)
    )
    before_df = evidence.get_first_raw_rows(selected_df.filter(is_sampled)).join(
        base, "id", "semi"
    )
    output_tables = write_tables(
        output_dir,
        before=before_df,
        after=project(
            base.filter(is_sampled),
            "id",
            *evidence.COMPARED_COLUMNS,
            *evidence.DERIVED_COLUMNS,
        ),
        changes=evidence.find_changed_cells(before_df, base),
        inflated_raw=selected_df.filter(is_overcounted).drop("accident"),
        inflated_clean=base.filter(is_overcounted),
    )
    return write_table(
        _summarize_samples(
            sample_ids, output_tables["after"], output_tables["changes"]
        ),
        f"{output_dir}/picks",
    )


def _summarize_samples(
    sample_ids: Mapping[int, str], after_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return the changed cell count and derived columns for each sample retained after cleaning."""
    sample_records = (
        {"criterio": criterion, "id": accident_id}
        for criterion, accident_id in sample_ids.items()
    )
    return (
        create_small_dataframe(
            after_df.sparkSession, sample_records, "criterio INT, id STRING"
        )
        .join(after_df, "id")
        .join(aggregate(changes_df, ["id"], cells="count(*)"), "id", "left")
        .selectExpr(
            "criterio",
            "id",
            "coalesce(cells, 0) AS celulas_alteradas",
            *evidence.DERIVED_COLUMNS,
        )
    )
