"""Audit multiple exported files at once, each against its sender's manifest.

``drafts`` holds the raw string values of all files, identified by ``lote``. ``manifests`` has one
row per ``lote`` with its header line and declared metrics. Drafts without a manifest are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.config import Config
from wreckon.functions.ratios import percent
from wreckon.functions.sql import (
    aggregate,
    assign,
    case,
    constant,
    inline,
    literal,
    project,
    array_duplicates,
    struct,
    text_array,
)
from wreckon.operators import duplicates
from wreckon.operators.joins import LookupTable, union_all
from wreckon.schema import BASE_COLUMNS
from wreckon.validation.audit import (
    EXAMPLES_PER_RULE,
    RESULT_COLUMNS,
    Repeats,
    build_rule_results,
)
from wreckon.validation.cells import ParsedColumns, is_blank, is_empty
from wreckon.validation.rules import (
    CRITICAL,
    FAILED,
    NOT_APPLICABLE,
    PASSED,
    ROWS,
    UNVERIFIED,
    Rulebook,
    build_contract_rule,
    build_flag_count_sql,
)

# File-level rules for headers and row count reconciliation.
DELIVERY_RULES = {
    "E001": "The header has every contract column.",
    "E002": "No header name occurs twice.",
    "E003": "No row index was exported by accident.",
    "E004": "The header has no unexpected column.",
    "M401": "The declared row accounting adds up and matches the rows delivered.",
}

# Warnings escalated to critical when unverifiable, and the rule omitted when unverifiable.
_CRITICAL_IF_UNVERIFIED = ("T203", "M404")
_NEVER_UNVERIFIED = "M405"

_RULE_STATUS = f"IF(violacoes > 0, {literal(FAILED)}, {literal(PASSED)})"
_BYTE_ORDER_MARK_PATTERN = literal(r"\A\x{feff}")


def check_headers(manifests: DataFrame, config: Config) -> DataFrame:
    """Check each file's header for missing, duplicate, accidental index and unexpected columns."""
    expected_columns = text_array(column.name for column in config.columns)
    is_index = f"{is_blank('name')} OR startswith(name, 'Unnamed') OR lower(name) IN ('index', 'level_0')"
    violations_by_rule = {
        "E001": "missing",
        "E002": array_duplicates("names"),
        "E003": f"filter(names, name -> {is_index})",
        "E004": f"filter(names, name -> NOT array_contains({expected_columns}, name))",
    }
    findings_sql = inline(
        struct(
            regra=literal(name),
            severidade=literal(
                build_contract_rule(config, name, DELIVERY_RULES[name]).severity
            ),
            offenders=violations_sql,
        )
        for name, violations_sql in violations_by_rule.items()
    )
    results_df = assign(
        _parse_headers(manifests, config).selectExpr("lote", "names", findings_sql),
        linhas_avaliadas="CAST(size(names) AS BIGINT)",
        violacoes="CAST(size(offenders) AS BIGINT)",
        exemplos=f"slice(sort_array(offenders), 1, {EXAMPLES_PER_RULE})",
    )
    return project(
        assign(results_df, status=_RULE_STATUS), "lote", *RESULT_COLUMNS, "exemplos"
    )


def find_unverifiable_rules(manifests: DataFrame, config: Config) -> DataFrame:
    """Find rules whose required columns are missing from a header, so none passes silently."""
    rule_metadata = [
        {
            "regra": f"C1-{column.name}",
            "severidade": column.severity,
            "colunas": [column.name],
        }
        for column in config.columns
    ] + [
        {
            "regra": name,
            "severidade": (
                CRITICAL if name in _CRITICAL_IF_UNVERIFIED else spec.severity
            ),
            "colunas": spec.columns,
        }
        for name, spec in config.rules.items()
        if name != _NEVER_UNVERIFIED
    ]
    rule_schema = "STRUCT<regra STRING, severidade STRING, colunas ARRAY<STRING>>"
    incomplete_df = _parse_headers(manifests, config).filter("size(missing) > 0")
    rules_df = incomplete_df.select(
        "lote", "missing", F.inline(constant(rule_metadata, f"ARRAY<{rule_schema}>"))
    )
    return project(
        rules_df.filter("arrays_overlap(colunas, missing)"),
        "lote",
        "regra",
        "severidade",
        status=literal(UNVERIFIED),
        colunas_ausentes="sort_array(array_intersect(colunas, missing))",
    )


def reconcile_row_counts(manifests: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Reconcile declared counts with ``row_counts``, the actual ``linhas`` per ``lote``."""
    declared_total = "CAST(duplicatas_removidas AS DECIMAL(20, 0)) + linhas_quarentena + linhas_mantidas"
    mismatch_count = f"int({declared_total} <> linhas_entrada) + int(ocorrencias_declaradas <> linhas)"
    files_df = assign(
        manifests.join(row_counts, "lote", "left"), linhas="coalesce(linhas, 0)"
    )
    files_df = assign(files_df, faults=f"IF(reconciliar, {mismatch_count}, NULL)")
    status = case(
        {
            "NOT reconciliar": literal(NOT_APPLICABLE),
            "faults IS NULL": literal(UNVERIFIED),
            "faults > 0": literal(FAILED),
        },
        otherwise=literal(PASSED),
    )
    return project(
        files_df,
        "lote",
        regra="'M401'",
        severidade=literal(CRITICAL),
        status=status,
        linhas_avaliadas="IF(faults IS NULL, 0, linhas_entrada)",
        violacoes="coalesce(faults, 0L)",
        linhas="linhas",
    )


def evaluate_all_rules(
    manifests: DataFrame, flag_counts: DataFrame, rulebook: Rulebook
) -> DataFrame:
    """Evaluate all rules per file, using the ``flag_counts`` of an audit scoped by ``lote``."""
    files_df = project(_parse_headers(manifests, rulebook.config), "lote", "missing")
    content_results = build_rule_results(
        files_df.join(flag_counts, "lote", "left"), rulebook
    )
    result_dfs = (
        check_headers(manifests, rulebook.config),
        content_results.filter("NOT arrays_overlap(colunas, missing)"),
        assign(
            find_unverifiable_rules(manifests, rulebook.config),
            linhas_avaliadas="0L",
            violacoes="0L",
        ),
        reconcile_row_counts(
            manifests, project(flag_counts, "lote", linhas=build_flag_count_sql(ROWS))
        ),
    )
    combined_df = union_all(
        *(project(df, "lote", *RESULT_COLUMNS) for df in result_dfs)
    )
    violation_pct = percent("violacoes", "linhas_avaliadas", 6)
    return assign(combined_df, pct_violacoes=f"coalesce({violation_pct}, 0)")


def build_row_metrics(parsed_columns: ParsedColumns) -> dict[str, str]:
    """Build per-row SQL for :func:`compare_metrics`; add ``parsed_columns`` before applying it."""
    return {
        "digest": duplicates.row_hash_sql(BASE_COLUMNS),
        "deaths": parsed_columns.integer("qtd_mortos"),
        "empties": " + ".join(f"int({is_empty(name)})" for name in BASE_COLUMNS),
        "id": "coalesce(id, '')",
    }


def before_after(manifests: DataFrame, drafts: DataFrame) -> DataFrame:
    """Compare the metrics declared for the raw data with those of each delivered file."""
    parsed_columns = ParsedColumns()
    metrics = build_row_metrics(parsed_columns)
    return compare_metrics(
        manifests, project(parsed_columns.add_to(drafts), "lote", **metrics)
    )


def compare_metrics(manifests: DataFrame, row_metrics: DataFrame) -> DataFrame:
    """Compute :func:`before_after` from ``lote`` and :func:`build_row_metrics` columns."""
    sums = {name: f"sum({name})" for name in ("deaths", "empties")}
    version_metrics = aggregate(
        row_metrics, ["lote", "id", "digest"], lines="count(*)", **sums
    )
    id_metrics = aggregate(
        version_metrics, ["lote", "id"], lines="sum(lines)", versions="count(*)", **sums
    )
    file_metrics = aggregate(
        id_metrics,
        ["lote"],
        lines="sum(lines)",
        ids="count(*)",
        repeats="sum(lines - versions)",
        **sums,
    )
    metric_pairs = {
        "linhas": ("linhas_entrada", "lines"),
        "ids_distintos": ("ids_brutos", "ids"),
        "duplicatas_exatas": ("duplicatas_removidas", "repeats"),
        "mortos_por_linha": ("mortos_por_linha", "deaths"),
        "mortos_por_pessoa": ("mortos_por_pessoa", "deaths"),
        "celulas_vazias": ("CAST(NULL AS BIGINT)", "empties"),
    }
    comparison_sql = inline(
        struct(metrica=literal(name), antes=declared, depois=f"coalesce({actual}, 0L)")
        for name, (declared, actual) in metric_pairs.items()
    )
    return manifests.join(file_metrics, "lote", "left").selectExpr(
        "lote", comparison_sql
    )


def find_duplicate_ids(drafts: DataFrame) -> DataFrame:
    """Find duplicate-id rows, distinguishing exact duplicates, conflicts and cross-file reuse."""
    duplicate_ids = Repeats(drafts, BASE_COLUMNS)
    distinct_counts = aggregate(
        duplicate_ids.rows,
        ["id"],
        lotes_com_id="count(DISTINCT lote)",
        versoes=f"count(DISTINCT {duplicates.row_content_sql(BASE_COLUMNS)})",
    )
    flagged_df = project(
        duplicate_ids.flagged_rows(),
        "linha",
        "lote",
        "id",
        "linhas_com_id",
        "copia_integral",
    )
    return project(
        LookupTable(distinct_counts, ["id"]).attach(flagged_df),
        "linha",
        "lote",
        "id",
        "linhas_com_id",
        "lotes_com_id",
        "versoes",
        "copia_integral",
    )


def _parse_headers(manifests: DataFrame, config: Config) -> DataFrame:
    header = f"regexp_replace(cabecalho, {_BYTE_ORDER_MARK_PATTERN}, '')"
    headers_df = assign(manifests, names=f"split({header}, ';')")
    expected_columns = text_array(column.name for column in config.columns)
    return assign(headers_df, missing=f"array_except({expected_columns}, names)")
