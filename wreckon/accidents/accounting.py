"""Reconciliation, data quality and class balance reports for the cleaning stage."""

from pyspark.sql import DataFrame

from wreckon.accidents import cleaning
from wreckon.accidents.standardization import nullify_missing_markers, standardize
from wreckon.config import Config
from wreckon.functions.ratios import percent
from wreckon.functions.sql import aggregate, assign, inline, literal, project, struct
from wreckon.functions.text import as_read, fill_missing_label
from wreckon.operators import duplicates
from wreckon.operators.joins import LookupTable, union_all
from wreckon.schema import CLASS_COLUMN, RAW_FIELDS, YES
from wreckon.sources import scratch

# The field that identifies an entity of each level within its accident.
LEVEL_IDENTIFIERS = {
    "pessoa": "pesid",
    "veiculo": "id_veiculo",
    "causa": "causa_acidente",
    "tipo_evento": "ordem_tipo_acidente",
}

# Columns whose distinct counts and null counts are compared before and after cleaning.
DISTINCT_COUNT_COLUMNS = ("id", "tracado_via", "dia_semana", "uso_solo")
NULL_COUNT_COLUMNS = (
    "classificacao_acidente",
    "condicao_metereologica",
    "sentido_via",
    "fase_dia",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "km",
    "br",
)

_RAW_ROW_DIGEST = duplicates.row_hash_sql(RAW_FIELDS, as_read)
_COUNT_AGGREGATES = {"linhas": "count(*)"} | {
    f"nulos_{name}": f"count_if({name} IS NULL)" for name in NULL_COUNT_COLUMNS
}


def count_raw_rows(rows: DataFrame) -> DataFrame:
    """Count raw rows, distinct rows and nulls, grouped by ``DISTINCT_COUNT_COLUMNS``.

    The reconciliation, raw quality and layout label reports all reuse this single scan.
    """
    hashed = nullify_missing_markers(
        assign(rows, digest=_RAW_ROW_DIGEST),
        DISTINCT_COUNT_COLUMNS + NULL_COUNT_COLUMNS,
    )
    counts_by_hash = aggregate(
        hashed, [*DISTINCT_COUNT_COLUMNS, "digest"], **_COUNT_AGGREGATES
    )
    sum_exprs = {name: f"sum({name})" for name in _COUNT_AGGREGATES}
    return aggregate(
        counts_by_hash, DISTINCT_COUNT_COLUMNS, distintas="count(*)", **sum_exprs
    )


def reconciliation(
    raw_counts: DataFrame, total_rows: int, config: Config, summary: DataFrame
) -> DataFrame:
    """Reconcile the duplicate, quarantined and retained row counts against the input total.

    ``raw_counts`` comes from :func:`count_raw_rows`. ``total_rows`` is counted separately, so
    ``reconciliado`` is an independent check that every row is accounted for.
    """
    counts_by_id = aggregate(
        standardize(project(raw_counts, "id", "linhas", lines="distintas"), config),
        ["id"],
        repeats="sum(linhas - lines)",
        lines="sum(lines)",
    )
    status_by_id = project(summary, "id", "kept", "qtd_pessoas").hint("merge")
    outcome_counts = aggregate(
        counts_by_id.join(status_by_id, "id", "left"),
        duplicatas="coalesce(sum(repeats), 0)",
        quarentena="coalesce(sum(IF(kept, 0, lines)), 0)",
        mantidas="coalesce(sum(IF(kept, lines, 0)), 0)",
        ocorrencias="count_if(kept)",
        pessoas="coalesce(sum(IF(kept, qtd_pessoas, 0)), 0)",
        ids_com_conflito="count_if(NOT kept)",
    )
    total_literal = f"{total_rows}L"
    return outcome_counts.selectExpr(
        f"{total_literal} AS linhas_entrada",
        "duplicatas",
        "quarentena",
        "mantidas",
        f"duplicatas + quarentena + mantidas = {total_literal} AS reconciliado",
        "ocorrencias",
        "pessoas",
        "ids_com_conflito",
    )


def before_after(raw_counts: DataFrame, base: DataFrame, config: Config) -> DataFrame:
    """Compare row, column, duplicate, distinct and null counts before and after cleaning.

    ``raw_counts`` comes from :func:`count_raw_rows`. The base is grouped by id, so it has no
    duplicates.
    """
    base_counts = aggregate(
        base, DISTINCT_COUNT_COLUMNS, distintas="count(*)", **_COUNT_AGGREGATES
    )
    metrics = union_all(
        _compute_quality_metrics(raw_counts, len(RAW_FIELDS), "antes"),
        _compute_quality_metrics(base_counts, len(config.columns), "depois"),
    )
    return aggregate(metrics, ["metrica"], antes="max(antes)", depois="max(depois)")


def find_weekday_mismatches(base: DataFrame) -> DataFrame:
    """Count accidents per mismatched pair of recorded and derived weekdays, with a sample id."""
    return aggregate(
        base.filter(f"dia_semana_divergente = {literal(YES)}"),
        ["dia_semana", "dia_semana_calculado"],
        ocorrencias="count(*)",
        exemplo_id="min(id)",
    )


def summarize_eligibility(base: DataFrame) -> DataFrame:
    """Count accidents by training eligibility and combination of missing model inputs."""
    filled = assign(base, entradas_ausentes="coalesce(entradas_ausentes, '(nenhuma)')")
    return aggregate(
        filled, ["elegivel_modelo", "entradas_ausentes"], ocorrencias="count(*)"
    )


def class_composition(base: DataFrame) -> DataFrame:
    """Compute the severity class distribution for all accidents and for training-eligible ones."""
    counts = aggregate(
        project(base, "elegivel_modelo", classe=fill_missing_label(CLASS_COLUMN)),
        ["classe"],
        base_limpa="count(*)",
        elegiveis_para_treino=f"count_if(elegivel_modelo = {literal(YES)})",
    )
    return assign(
        counts,
        pct_base_limpa=percent("base_limpa", "sum(base_limpa) OVER ()", 3),
        pct_elegiveis=percent(
            "elegiveis_para_treino", "sum(elegiveis_para_treino) OVER ()", 3
        ),
    )


def check_level_consistency(rows: DataFrame, config: Config) -> DataFrame:
    """Count entities with conflicting values for each person, vehicle, cause and event field.

    ``perdidos_na_primeira`` counts the values lost by keeping only each entity's first row.
    """
    quarantined_ids = cleaning.get_quarantined_ids(
        cleaning.aggregate_attributes(rows, config)
    )

    def check_level(level: str) -> DataFrame:
        fields = [field.name for field in config.dictionary if field.level == level]
        variants = aggregate(rows, ["id", *fields], linha_origem="min(linha_origem)")
        retained_rows = quarantined_ids.excluding(
            standardize(variants, config).withColumnRenamed("id", "accident")
        )
        return _count_level_conflicts(retained_rows, level)

    return union_all(*map(check_level, LEVEL_IDENTIFIERS))


def count_victims_by_cause(rows: DataFrame, config: Config) -> DataFrame:
    """Count accidents and victims per cause and per event type, once per accident in each group."""
    dimensions = ("causa_acidente", "tipo_acidente")
    entities = scratch.materialize(cleaning.extract_entities(rows, config))
    retained_ids = project(
        cleaning.aggregate_attributes(rows, config).filter("kept"), "id"
    )
    accident_totals = LookupTable(
        cleaning.totals(entities).join(retained_ids.hint("merge"), "id"), ["id"]
    )
    dimension_values = project(
        entities, "id", dimensao="entity", valor=f"coalesce({', '.join(dimensions)})"
    )
    primary_value = "IF(dimensao = 'causa_acidente', causa_principal_acidente, tipo_acidente_principal)"
    return aggregate(
        accident_totals.attach(dimension_values.filter("valor IS NOT NULL")),
        ["dimensao", "valor"],
        ocorrencias="count(*)",
        como_principal=f"count_if(valor = {primary_value})",
        pessoas="sum(qtd_pessoas)",
        feridos="sum(qtd_feridos)",
        mortos="sum(qtd_mortos)",
    )


def _compute_quality_metrics(
    counts: DataFrame, column_count: int, value_column: str
) -> DataFrame:
    metrics = aggregate(
        counts,
        colunas=f"{column_count}L",
        duplicatas_exatas="coalesce(sum(linhas - distintas), 0)",
        **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_AGGREGATES},
        **{
            f"distintos_{name}": f"count(DISTINCT {name})"
            for name in DISTINCT_COUNT_COLUMNS
        },
    )
    return metrics.unpivot([], metrics.columns, "metrica", value_column)


def _count_level_conflicts(rows: DataFrame, level: str) -> DataFrame:
    identifier = LEVEL_IDENTIFIERS[level]
    fields = [
        name
        for name in rows.columns
        if name not in ("accident", "linha_origem", identifier)
    ]
    flags = {}
    for name in fields:
        flags[f"conflict_{name}"] = f"min({name}) <> max({name})"
        flags[f"lost_{name}"] = (
            f"min(IF({name} IS NULL, NULL, linha_origem)) > min(linha_origem)"
        )
    entities = aggregate(
        rows.filter(f"{identifier} IS NOT NULL"), ["accident", identifier], **flags
    )
    counts = aggregate(
        entities, total="count(*)", **{flag: f"count_if({flag})" for flag in flags}
    )
    return counts.selectExpr(
        inline(
            struct(
                coluna=literal(name),
                nivel=literal(level),
                entidades="total",
                com_conflito=f"conflict_{name}",
                perdidos_na_primeira=f"lost_{name}",
            )
            for name in fields
        )
    )
