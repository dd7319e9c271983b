"""Validate exported files against the data quality contract and write the results."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_element_at

from wreckon.functions.sql import aggregate, assign, constant, literal, project
from wreckon.operators.joins import union_all
from wreckon.operators.ranking import top_k_per_group
from wreckon.session import run_concurrently
from wreckon.sources import delimited, scratch
from wreckon.sources.raw_files import number_in_file_order
from wreckon.sources.tables import require_columns, create_small_dataframe, write_table
from wreckon.validation import exports, gate
from wreckon.validation.audit import EXAMPLES_PER_RULE, Audit
from wreckon.validation.rules import FAILED, THIN_CLASS, Rulebook

_METRIC_NAMES = (
    "linhas_entrada",
    "duplicatas_removidas",
    "linhas_quarentena",
    "linhas_mantidas",
    "ocorrencias_declaradas",
    "ids_brutos",
    "mortos_por_linha",
    "mortos_por_pessoa",
)


class ValidationResult(NamedTuple):
    """The saved rule results and verdicts, and all underlying violations."""

    rules: DataFrame
    verdicts: DataFrame
    offences: DataFrame

    def approved(self) -> bool:
        """Return True if no file was rejected."""
        return self.verdicts.filter("codigo_saida <> 0").isEmpty()


def run(
    drafts: DataFrame, manifests: DataFrame, rulebook: Rulebook, output: str
) -> ValidationResult:
    """Write ``rules`` with up to five examples each, ``verdicts`` and ``before_after``.

    Scans ``drafts`` at most three times: to evaluate rules, read ids and check duplicate ids.
    """
    require_columns(drafts, ("linha", "lote"), "the table of drafts")
    require_columns(
        manifests, ("lote", "cabecalho", "reconciliar", *_METRIC_NAMES), "the manifests"
    )
    audit = Audit(drafts, rulebook, scope=["lote"])
    findings = audit.findings(**exports.build_row_metrics(rulebook.readings))
    comparison = exports.compare_metrics(
        manifests, findings.filter("digest IS NOT NULL")
    )
    low_support_classes = audit.class_support(findings).filter(
        f"support < {rulebook.limits.min_class_support}"
    )
    low_support_examples = project(
        top_k_per_group(low_support_classes, ["lote"], ["label"], EXAMPLES_PER_RULE),
        "lote",
        regra=literal(THIN_CLASS),
        valores="array(label, string(support))",
    )

    def write_rules() -> ValidationResult:
        rule_counts, examples = run_concurrently(
            drafts.sparkSession,
            lambda: scratch.materialize(audit.tallies(findings)),
            lambda: scratch.materialize(audit.examples(findings).drop("violacoes")),
        )
        results = exports.evaluate_all_rules(manifests, rule_counts, rulebook)
        report = _with_rule_details(
            results, union_all(examples, low_support_examples), manifests, rulebook
        )
        rules = write_table(report, f"{output}/rules")
        verdicts = write_table(gate.verdicts(rules, ["lote"]), f"{output}/verdicts")
        return ValidationResult(rules, verdicts, audit.offences(findings))

    validation, _ = run_concurrently(
        drafts.sparkSession,
        write_rules,
        lambda: write_table(comparison, f"{output}/before_after"),
    )
    return validation


def run_on_files(
    spark: SparkSession,
    path: str,
    rulebook: Rulebook,
    output: str,
    reconciliation: Mapping[str, int] | None = None,
    multiline: bool = True,
    diagnosis: Mapping | None = None,
) -> ValidationResult:
    """Validate the delimited file, or folder of part files, at ``path`` as a single export.

    ``reconciliation`` holds the row counts from cleaning; without it that rule does not apply.
    ``diagnosis`` is the raw data summary, which adds raw id and death counts to the comparison.
    """
    declared_counts = reconciliation or {}
    manifest = {
        "lote": 1,
        "cabecalho": delimited.read_header(spark, path),
        "reconciliar": reconciliation is not None,
        "linhas_entrada": declared_counts.get("linhas_entrada"),
        "duplicatas_removidas": declared_counts.get("duplicatas"),
        "linhas_quarentena": declared_counts.get("quarentena"),
        "linhas_mantidas": declared_counts.get("mantidas"),
        "ocorrencias_declaradas": declared_counts.get("ocorrencias"),
    }
    if diagnosis:
        (deaths,) = (
            sums for sums in diagnosis["somas_de_vitimas"] if sums["medida"] == "mortos"
        )
        manifest["ids_brutos"] = diagnosis["granularidade"]["ids_distintos"]
        manifest["mortos_por_linha"] = deaths["soma_ingenua"]
        manifest["mortos_por_pessoa"] = deaths["soma_por_pessoa"]
    metrics_ddl = ", ".join(f"{name} BIGINT" for name in _METRIC_NAMES)
    ddl = f"lote BIGINT, cabecalho STRING, reconciliar BOOLEAN, {metrics_ddl}"
    rows = number_in_file_order(
        delimited.read_cells(spark, path, rulebook.cells, multiline), "linha"
    )
    return run(
        assign(rows, lote="1L"),
        create_small_dataframe(spark, [manifest], ddl),
        rulebook,
        output,
    )


def _with_rule_details(
    results: DataFrame,
    row_examples: DataFrame,
    manifests: DataFrame,
    rulebook: Rulebook,
) -> DataFrame:
    """Add each rule's ``descricao`` to ``results``, plus ``exemplos`` for failed rules."""
    header_examples = exports.check_headers(manifests, rulebook.config).selectExpr(
        "lote", "regra", "explode(exemplos) AS name"
    )
    examples = aggregate(
        union_all(
            row_examples,
            project(header_examples, "lote", "regra", valores="array(name)"),
        ),
        ["lote", "regra"],
        exemplos="sort_array(collect_list(struct(linha, id, valores)))",
    )
    descriptions = {
        **{f"C1-{name}": "The column is present." for name in rulebook.cells},
        **{name: rule.description for name, rule in rulebook.rules.items()},
        **exports.DELIVERY_RULES,
    }
    description = try_element_at(
        constant(descriptions, "MAP<STRING, STRING>"), col("regra")
    )
    with_descriptions = results.withColumn("descricao", description)
    with_examples = with_descriptions.join(examples, ["lote", "regra"], "left")
    return assign(
        with_examples,
        exemplos=f"coalesce(IF(status = '{FAILED}', exemplos, NULL), array())",
    )
