"""Report the impact of a proposed data quality contract before it is adopted."""

from functools import partial

from pyspark.sql import DataFrame

from wreckon.functions.sql import project
from wreckon.session import run_concurrently
from wreckon.sources import scratch
from wreckon.sources.tables import write_table
from wreckon.validation import exports, gate
from wreckon.validation.audit import Audit
from wreckon.validation.rules import Rulebook

_COMPARED_COLUMNS = ("severidade", "status", "violacoes")
_SIDES = ("antes", "depois")


def run(
    drafts: DataFrame,
    manifests: DataFrame,
    current: Rulebook,
    proposed: Rulebook,
    output_dir: str,
) -> DataFrame:
    """Write differing rule results to ``changed_results``, with each export's old and new gate status."""

    def evaluate_rulebook(rulebook: Rulebook, side: str) -> tuple[DataFrame, DataFrame]:
        audit_counts_df = scratch.materialize(
            Audit(drafts, rulebook, scope=["lote"]).tallies()
        )
        results_df = scratch.materialize(
            exports.evaluate_all_rules(manifests, audit_counts_df, rulebook)
        )
        status_df = gate.verdicts(results_df, ["lote"])
        return (
            project(
                results_df,
                "lote",
                "regra",
                **{side: f"struct({', '.join(_COMPARED_COLUMNS)})"},
            ),
            project(status_df, "lote", **{f"veredito_{side}": "status_global"}),
        )

    (old_results_df, old_status_df), (new_results_df, new_status_df) = run_concurrently(
        drafts.sparkSession,
        partial(evaluate_rulebook, current, "antes"),
        partial(evaluate_rulebook, proposed, "depois"),
    )
    changed_df = old_results_df.join(new_results_df, ["lote", "regra"], "full").filter(
        "NOT antes <=> depois"
    )
    report_df = (
        changed_df.join(old_status_df, "lote")
        .join(new_status_df, "lote")
        .selectExpr(
            "lote",
            "regra",
            *(
                f"{side}.{name} AS {name}_{side}"
                for name in _COMPARED_COLUMNS
                for side in _SIDES
            ),
            *(f"veredito_{side}" for side in _SIDES),
        )
    )
    return write_table(report_df, f"{output_dir}/changed_results")
