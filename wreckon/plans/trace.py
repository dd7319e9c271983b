"""Trace rule violations in a cleaned base table back to their source files and rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wreckon.accidents.conversions import LINEAGE_COLUMNS
from wreckon.accidents.standardization import prefilter_by_ids
from wreckon.functions.sql import aggregate, constant, project
from wreckon.functions.text import as_read
from wreckon.operators import duplicates
from wreckon.operators.joins import LookupTable
from wreckon.operators.rollup import first_rows
from wreckon.schema import RAW_FIELDS
from wreckon.sources import scratch
from wreckon.sources.tables import write_table
from wreckon.validation.rules import Rulebook


def run(
    violations: DataFrame, raw_rows: DataFrame, rulebook: Rulebook, output: str
) -> DataFrame:
    """Write ``traced_violations``: the base table's ``violations`` with lineage from ``raw_rows``.

    Each includes the count, first line number and source files of its accident's distinct raw rows.
    """
    violations = scratch.materialize(
        project(violations, "regra", "valores", accident="id")
    )
    violating_ids = LookupTable(violations.select("accident").distinct(), ["accident"])
    # Hash rows before the join, which shuffles every row when there are many violating ids.
    hashed_rows = project(
        prefilter_by_ids(raw_rows, rulebook.config, violating_ids),
        "accident",
        *LINEAGE_COLUMNS,
        digest=duplicates.row_hash_sql(RAW_FIELDS, as_read),
    )
    source_rows = violating_ids.matching(hashed_rows)
    deduplicated = first_rows(
        source_rows, ["accident", "digest"], "linha_origem", LINEAGE_COLUMNS
    )
    lineage = aggregate(
        deduplicated,
        ["accident"],
        linhas_mantidas="count(*)",
        primeira_linha="min(linha_origem)",
        arquivos="sort_array(collect_set(arquivo_origem))",
    )
    severities = {name: rule.severity for name, rule in rulebook.rules.items()}
    traced = violations.join(lineage, "accident").select(
        col("accident").alias("id"),
        "regra",
        constant(severities, "MAP<STRING, STRING>")[col("regra")].alias("severidade"),
        "valores",
        "linhas_mantidas",
        "primeira_linha",
        "arquivos",
    )
    return write_table(traced, f"{output}/traced_violations")
