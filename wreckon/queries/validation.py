"""Queries that validate data against the data quality contract.

Queries that return results per ``lote`` validate each export separately; the others treat all
drafts as a single file.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents import accounting, cleaning
from wreckon.config import Config
from wreckon.functions.sql import aggregate, literal
from wreckon.operators.joins import union_all
from wreckon.plans import diagnose, export, impact, trace, validate
from wreckon.session import run_concurrently
from wreckon.sources import delimited, scratch
from wreckon.sources.dataset import Dataset
from wreckon.sources.tables import collect_records
from wreckon.validation import exports, gate
from wreckon.validation.audit import Audit
from wreckon.validation.rules import CRITICAL, Limits, Rulebook

# Pin the audit date so that results do not depend on the run date.
LIMITS = Limits(audit_day=date(2026, 9, 12))


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the validation job and return the result of every rule for every export."""
    dataset = Dataset(spark, folder)
    rulebook = Rulebook(dataset.config, LIMITS)
    report = validate.run(
        dataset.drafts(), dataset.manifests(), rulebook, dataset.output("validate")
    )
    return report.rules.drop("descricao", "exemplos")


def export_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export's status (approved, approved with warnings or rejected) and the rules behind it."""
    return gate.verdicts(_audit_exports(spark, folder), ["lote"])


def rule_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count exports by rule and status to identify common failures."""
    return gate.count_statuses(_audit_exports(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the pre-analysis quality gate for the published base table and the combined drafts."""
    dataset = Dataset(spark, folder)
    rulebook = Rulebook(dataset.config, LIMITS)

    def evaluate_table(table_name: str, df: DataFrame) -> DataFrame:
        gate_result = gate.evaluate_gate(Audit(df, rulebook).results()).drop(
            "regras_criticas"
        )
        return gate_result.selectExpr(f"{literal(table_name)} AS base", "*")

    return union_all(
        *run_concurrently(
            spark,
            lambda: evaluate_table("occurrences", dataset.base()),
            lambda: evaluate_table("occurrence_drafts", dataset.drafts()),
        )
    )


def clean_then_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and export the data, then validate the exported text to find remaining violations."""
    dataset = Dataset(spark, folder)
    output_dir = dataset.output("export")
    export.run(
        cleaning.clean(dataset.raw_rows(), dataset.config), dataset.config, output_dir
    )
    exported_rows = export.read_cleaned_export(spark, dataset.config, output_dir)
    return Audit(exported_rows, Rulebook(dataset.config, LIMITS)).results()


def trace_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, export and validate the data, then trace each violation to its source files and rows."""
    dataset = Dataset(spark, folder)
    raw_rows = dataset.raw_rows()
    config = dataset.config
    output_dir = dataset.output("trace")
    rulebook = Rulebook(config, LIMITS)
    summary = scratch.materialize(cleaning.summarize(raw_rows, config))
    reconciliation = accounting.reconciliation(
        accounting.count_raw_rows(raw_rows), raw_rows.count(), config, summary
    )
    _, (row_counts,), raw_metrics = run_concurrently(
        spark,
        lambda: export.run(cleaning.build_base(summary, config), config, output_dir),
        lambda: collect_records(reconciliation),
        lambda: diagnose.summarize_by_key(raw_rows),
    )
    report = validate.run_on_files(
        spark,
        f"{output_dir}/text",
        rulebook,
        output_dir,
        row_counts,
        multiline=False,
        diagnosis=raw_metrics,
    )
    return trace.run(report.offences, raw_rows, rulebook, output_dir)


def contract_change_impact(
    spark: SparkSession, folder: str, proposed: Rulebook | None = None
) -> DataFrame:
    """Return the rule results and export verdicts that a proposed contract would change."""
    dataset = Dataset(spark, folder)
    current = Rulebook(dataset.config, LIMITS)
    proposed = proposed or _build_proposed_rulebook(dataset.config)
    return impact.run(
        dataset.drafts(),
        dataset.manifests(),
        current,
        proposed,
        dataset.output("impact"),
    )


def header_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check each export's header for missing, duplicate, leftover index and unexpected columns."""
    dataset = Dataset(spark, folder)
    return exports.check_headers(dataset.manifests(), dataset.config)


def unverifiable_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rules that cannot be evaluated because an export is missing required columns."""
    dataset = Dataset(spark, folder)
    return exports.find_unverifiable_rules(dataset.manifests(), dataset.config)


def reconciliation_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each export's declared row counts reconcile and match its actual row count."""
    dataset = Dataset(spark, folder)
    row_counts = aggregate(dataset.drafts(), ["lote"], linhas="count(*)")
    return exports.reconcile_row_counts(dataset.manifests(), row_counts)


def audited_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sender's declared raw metrics with metrics computed from the export."""
    dataset = Dataset(spark, folder)
    return exports.before_after(dataset.manifests(), dataset.drafts())


def key_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the data is non-empty, ids are populated and unique, and no row is duplicated."""
    return _audit_rule_family(spark, folder, "key")


def column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check each column's nullability, whitespace, pattern, type, range and domain constraints."""
    return _audit_rule_family(spark, folder, "column")


def temporal_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check for invalid dates and times, dates outside the declared period, and future dates."""
    return _audit_rule_family(spark, folder, "temporal")


def count_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check victim counts against totals and severity, and range-check location and vehicle count."""
    return _audit_rule_family(spark, folder, "count")


def derived_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check that derived calendar columns and flags match their recomputed values."""
    return _audit_rule_family(spark, folder, "derived")


def eligibility_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the training eligibility flag is valid and each class has enough eligible rows."""
    return _audit_rule_family(spark, folder, "eligibility")


def duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows sharing an id: exact duplicates, conflicting versions or ids reused across exports."""
    return exports.find_duplicate_ids(Dataset(spark, folder).drafts())


def violating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row that violates the contract, with its failed rules and their highest severity."""
    dataset = Dataset(spark, folder)
    return Audit(dataset.drafts(), Rulebook(dataset.config, LIMITS)).violating_rows(
        keep=["lote"]
    )


def rule_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five violating rows for each failed rule, with the relevant values."""
    dataset = Dataset(spark, folder)
    return Audit(dataset.drafts(), Rulebook(dataset.config, LIMITS)).examples()


def typed_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Cast drafts to their declared types, nulling invalid values and listing the failed columns."""
    dataset = Dataset(spark, folder)
    return delimited.apply_types(
        dataset.drafts(), dataset.config.columns, keep=["linha"]
    )


def _build_proposed_rulebook(config: Config) -> Rulebook:
    """Build the default proposed contract.

    It starts the year in December, allows km 0 and dust as a weather condition, raises the
    minimum latitude, and makes ``municipio`` violations critical.
    """
    weather_domain = {column.name: column.domain for column in config.columns}[
        "condicao_metereologica"
    ]
    revised_config = config.revised(
        latitude={"minimum": -28.0},
        condicao_metereologica={
            "domain": None if weather_domain is None else (*weather_domain, "Poeira")
        },
        municipio={"severity": CRITICAL},
    )
    period = (date(2024, 12, 1), date(2025, 11, 30))
    return Rulebook(revised_config, replace(LIMITS, period=period, min_km=0.0))


def _audit_exports(spark: SparkSession, folder: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    rulebook = Rulebook(dataset.config, LIMITS)
    audit_counts = scratch.materialize(
        Audit(dataset.drafts(), rulebook, scope=["lote"]).tallies()
    )
    return exports.evaluate_all_rules(dataset.manifests(), audit_counts, rulebook)


def _audit_rule_family(spark: SparkSession, folder: str, family: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    return Audit(dataset.drafts(), Rulebook(dataset.config, LIMITS, [family])).results()
