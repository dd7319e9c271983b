"""Aggregate raw person x cause x event rows into one row per accident.

An accident is retained if none of its attributes has conflicting values; otherwise all its rows
are quarantined, as are rows without an id. The base is built from first rows and distinct counts,
which duplicates do not affect, so it needs no deduplication pass.
"""

from pyspark.sql import DataFrame

from wreckon.accidents import conversions
from wreckon.accidents.standardization import (
    fields_for_review,
    needs_review,
    prefilter_by_ids,
    standardize,
    may_be_invalid_age,
)
from wreckon.config import Config
from wreckon.functions import dates
from wreckon.functions.numbers import to_integer, to_whole_number, format_decimal_text
from wreckon.functions.sql import aggregate, assign, literal, is_in, project, quoted
from wreckon.functions.text import as_read, by_fold, fold, yes_no
from wreckon.operators import duplicates, rollup
from wreckon.operators.joins import LookupTable
from wreckon.schema import (
    ACCIDENT_ATTRIBUTES,
    CLASS_COLUMN,
    INDICATORS,
    RAW_FIELDS,
    WEEKEND,
    YES,
)
from wreckon.sources import scratch

CONFLICT_REASON = "colunas de ocorrencia com valores divergentes dentro do mesmo id"
NULL_KEY_REASON = "null key"

COUNT_COLUMNS = (
    "qtd_pessoas",
    "qtd_ilesos",
    "qtd_feridos_leves",
    "qtd_feridos_graves",
    "qtd_feridos",
    "qtd_mortos",
    "qtd_estado_fisico_nao_informado",
    "qtd_veiculos",
    "qtd_causas_distintas",
    "qtd_tipos_distintos",
)
CALENDAR_COLUMNS = (
    "data_inversa",
    "horario",
    "dia_semana",
    "dia_semana_calculado",
    "dia_semana_divergente",
    "ano",
    "mes",
    "mes_nome",
    "hora",
    "faixa_horaria",
    "fim_de_semana",
)
_DECIMAL_PLACES = {"km": 1, "latitude": 8, "longitude": 8}
_ENTITY_IDENTIFIERS = ("pesid", "id_veiculo", "causa_acidente", "tipo_acidente")
_PERSON_FIELDS = ("tipo_envolvido", "estado_fisico", "idade", "sexo", *INDICATORS)
_NO_OUTCOME = " + ".join(f"coalesce({name}, 0L)" for name in INDICATORS) + " = 0"
_ENTITY_FIELDS = (
    *_ENTITY_IDENTIFIERS,
    "causa_principal",
    "ordem_tipo_acidente",
    *INDICATORS,
)

# The raw columns that :func:`clean` reads.
BASE_SOURCE_COLUMNS = ("linha_origem", "id", *ACCIDENT_ATTRIBUTES, *_ENTITY_FIELDS)


def aggregate_attributes(rows: DataFrame, config: Config) -> DataFrame:
    """Aggregate attributes by standardized id (including null) and add the ``kept`` flag."""
    consolidated = rollup.consolidate_values(
        _get_attribute_variants(rows, config), ["id"], ACCIDENT_ATTRIBUTES
    )
    return assign(consolidated, kept="id IS NOT NULL AND size(conflicts) = 0")


def find_attribute_conflicts(rows: DataFrame, config: Config) -> DataFrame:
    """Return each attribute conflict that quarantines an accident, with two conflicting values."""
    variants = _get_attribute_variants(rows, config).filter("id IS NOT NULL")
    return rollup.find_conflicting_values(variants, ["id"], ACCIDENT_ATTRIBUTES)


def extract_entities(rows: DataFrame, config: Config) -> DataFrame:
    """Return one row per person, vehicle, cause and event type of each id, using its first row."""
    standardized = assign(
        standardize(project(rows, "linha_origem", "id", *_ENTITY_FIELDS), config),
        **{name: to_integer(name) for name in INDICATORS},
        is_main_cause=f"{by_fold('causa_principal', {'sim': YES})} = {literal(YES)}",
        is_first_event="ordem_tipo_acidente = '1'",
    )
    return rollup.aggregate_by_entity(
        standardized,
        "id",
        _ENTITY_IDENTIFIERS,
        **{name: f"min_by({name}, linha_origem)" for name in INDICATORS},
        main_cause_line="min(IF(is_main_cause, linha_origem, NULL))",
        first_event_line="min(IF(is_first_event, linha_origem, NULL))",
    )


def totals(entity_rows: DataFrame) -> DataFrame:
    """Compute the counts, main cause and first event per id from :func:`extract_entities`."""
    outcome_exprs = {
        f"qtd_{name}": f"coalesce(sum(IF(pesid IS NULL, NULL, {name})), 0)"
        for name in INDICATORS
    }
    counts = aggregate(
        entity_rows,
        ["id"],
        qtd_pessoas="count(pesid)",
        **outcome_exprs,
        qtd_estado_fisico_nao_informado=f"count_if(pesid IS NOT NULL AND {_NO_OUTCOME})",
        qtd_veiculos="count(id_veiculo)",
        qtd_causas_distintas="count(causa_acidente)",
        qtd_tipos_distintos="count(tipo_acidente)",
        causa_principal_acidente=_first_entity_value(
            "causa_acidente", "main_cause_line"
        ),
        tipo_acidente_principal=_first_entity_value(
            "tipo_acidente", "first_event_line"
        ),
    )
    return assign(counts, qtd_feridos="qtd_feridos_leves + qtd_feridos_graves")


def summarize(rows: DataFrame, config: Config) -> DataFrame:
    """Join :func:`aggregate_attributes` with :func:`totals` for retained and quarantined ids.

    The two sides read different columns and both end up partitioned by id, so the join needs no
    additional shuffle.
    """
    accident_totals = totals(extract_entities(rows, config))
    return aggregate_attributes(rows, config).join(
        accident_totals.hint("merge"), "id", "left"
    )


def build_base(summary: DataFrame, config: Config) -> DataFrame:
    """Derive columns for the retained accidents of :func:`summarize`, in contract column order."""
    return project(
        _with_derived_columns(summary, config),
        *(column.name for column in config.columns),
    )


def clean(rows: DataFrame, config: Config) -> DataFrame:
    """Build the clean base from ``rows``, with one row per retained accident."""
    return build_base(summarize(rows, config), config)


def build_base_without_totals(rows: DataFrame, config: Config) -> DataFrame:
    """Build the clean base without the :func:`totals` columns, at about half the cost."""
    return _with_derived_columns(aggregate_attributes(rows, config), config)


def with_calendar(accidents: DataFrame) -> DataFrame:
    """Nullify invalid dates and times, derive calendar columns, and flag weekday mismatches."""
    parsed = assign(
        accidents, _day=dates.to_date("data_inversa"), hora=dates.to_hour("horario")
    )
    enriched = assign(
        parsed,
        data_inversa="IF(_day IS NULL, NULL, data_inversa)",
        horario="IF(hora IS NULL, NULL, horario)",
        dia_semana_calculado=dates.weekday_name("_day"),
        ano="year(_day)",
        mes="month(_day)",
        mes_nome=dates.month_name("_day"),
        faixa_horaria=dates.clock_band("hora"),
    )
    recorded = "dia_semana"
    calculated = "dia_semana_calculado"
    same_weekday = (
        f"{recorded} <=> {calculated} OR {fold(recorded)} <=> {fold(calculated)}"
    )
    return assign(
        enriched.drop("_day"),
        dia_semana_divergente=yes_no(f"NOT ({same_weekday})"),
        fim_de_semana=yes_no(is_in("dia_semana_calculado", WEEKEND)),
    )


def with_eligibility(accidents: DataFrame, config: Config) -> DataFrame:
    """Flag unlabelled accidents as ineligible for training; missing inputs are only listed."""
    unlabelled = f"{CLASS_COLUMN} IS NULL"
    missing_inputs = (
        f"IF({quoted(name)} IS NULL, {literal(name)}, NULL)"
        for name in config.model_inputs
    )
    return assign(
        accidents,
        alvo_ausente=yes_no(unlabelled),
        elegivel_modelo=yes_no(f"NOT {unlabelled}"),
        motivo_inelegibilidade=f"IF({unlabelled}, '{CLASS_COLUMN} ausente', NULL)",
        entradas_ausentes=f"nullif(concat_ws('; ', array({', '.join(missing_inputs)})), '')",
    )


def get_quarantined_ids(summary: DataFrame) -> LookupTable:
    """Return a lookup table of quarantined ids, keyed by ``accident``.

    ``summary`` comes from :func:`aggregate_attributes` or :func:`summarize`.
    """
    return LookupTable(
        project(summary.filter("NOT kept"), accident="id", held="TRUE"), ["accident"]
    )


def quarantine(rows: DataFrame, config: Config, held: LookupTable) -> DataFrame:
    """Return deduplicated, standardized rows for :func:`get_quarantined_ids`, with the reason."""
    candidates = prefilter_by_ids(
        project(rows, "linha_origem", *RAW_FIELDS), config, held
    )
    return _build_quarantine_rows(held.matching(candidates), config)


def extract_flagged_rows(
    rows: DataFrame, config: Config, held: LookupTable
) -> tuple[DataFrame, ...]:
    """Return :func:`quarantine` rows, fields for review and retained rows that may fail conversion.

    All three outputs are small and are extracted in a single scan.
    """
    may_be_invalid = (
        f"{may_be_invalid_age('idade')} OR {conversions.may_fail_conversion()}"
    )
    candidates = prefilter_by_ids(
        project(rows, *conversions.LINEAGE_COLUMNS, *RAW_FIELDS),
        config,
        held,
        may_be_invalid,
    )
    is_flagged = f"held OR {needs_review()} OR {conversions.may_fail_conversion()}"
    flagged = scratch.materialize(held.attach(candidates, "left").filter(is_flagged))
    quarantined = _build_quarantine_rows(flagged.filter("held"), config)
    return quarantined, fields_for_review(flagged), flagged.filter("held IS NULL")


def _build_quarantine_rows(rejected_rows: DataFrame, config: Config) -> DataFrame:
    hashed = assign(rejected_rows, digest=duplicates.row_hash_sql(RAW_FIELDS, as_read))
    deduplicated = rollup.first_rows(
        hashed, ["digest"], "linha_origem", rejected_rows.columns
    )
    reason_expr = (
        f"IF(id IS NULL, {literal(NULL_KEY_REASON)}, {literal(CONFLICT_REASON)})"
    )
    return standardize(deduplicated, config).selectExpr(
        "linha_origem", f"{reason_expr} AS motivo_quarentena", *RAW_FIELDS
    )


def persons(
    rows: DataFrame, config: Config, held: LookupTable, *extra_columns: str
) -> DataFrame:
    """Return one row per person in each retained accident, using only that person's first row."""
    return build_person_table(
        person_rows(rows, config, held, *extra_columns), *extra_columns
    )


def person_rows(
    rows: DataFrame, config: Config, held: LookupTable, *extra_columns: str
) -> DataFrame:
    """Return the standardized first row of each retained person, including ``extra_columns``."""
    details = f"struct({', '.join((*_PERSON_FIELDS, *extra_columns))})"
    keyed = standardize(
        project(rows, "linha_origem", "id", "pesid", details=details), config
    )
    deduplicated = rollup.first_rows(
        keyed.filter("pesid IS NOT NULL"), ["id", "pesid"], "linha_origem", ["details"]
    )
    retained_rows = held.excluding(
        deduplicated.selectExpr("id AS accident", "pesid AS person", "details.*")
    )
    return standardize(retained_rows, config).withColumnsRenamed(
        {"accident": "id", "person": "pesid"}
    )


def build_person_table(first_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the person table from the output of :func:`person_rows`."""
    typed = assign(
        first_rows, **{name: to_integer(name) for name in ("idade", *INDICATORS)}
    )
    no_outcome = f"CAST({_NO_OUTCOME} AS INT)"
    return project(
        typed,
        "id",
        "pesid",
        *_PERSON_FIELDS,
        *extra_columns,
        sem_estado_fisico=no_outcome,
    )


def _get_attribute_variants(rows: DataFrame, config: Config) -> DataFrame:
    """Deduplicate accident attributes before standardizing them, since they repeat on every row."""
    return standardize(project(rows, "id", *ACCIDENT_ATTRIBUTES).distinct(), config)


def _with_derived_columns(accidents: DataFrame, config: Config) -> DataFrame:
    return with_eligibility(
        _with_numeric_columns(with_calendar(accidents.filter("kept"))), config
    )


def _first_entity_value(identifier: str, line: str) -> str:
    return f"min_by({identifier}, IF(entity = {literal(identifier)}, {line}, NULL))"


def _with_numeric_columns(accidents: DataFrame) -> DataFrame:
    return assign(
        accidents,
        br=to_whole_number("br"),
        **{
            name: format_decimal_text(name, places)
            for name, places in _DECIMAL_PLACES.items()
        },
    )
