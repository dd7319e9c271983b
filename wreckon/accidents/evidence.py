"""Audit trail for cleaning: before-and-after values of changed cells, and sample accidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from wreckon.accidents.standardization import (
    TEXT_CLEANUP_RULE,
    NULL_TOKEN_RULE,
    get_category_rule,
    nullify_missing_markers,
)
from wreckon.functions.sql import aggregate, inline, literal, is_in, project, struct
from wreckon.functions.text import abbreviate, split_and_trim, trim
from wreckon.operators import rollup
from wreckon.operators.ranking import id_sort_keys, with_global_row_number
from wreckon.schema import CLASS_COLUMN, FATAL, YES

# Columns that are comparable because cleaning preserves their name and meaning.
COMPARED_COLUMNS = (
    "data_inversa",
    "dia_semana",
    "horario",
    "uf",
    "fase_dia",
    "sentido_via",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    CLASS_COLUMN,
)
_TEXT_CLEANUP_ONLY_COLUMNS = ("data_inversa", "horario", CLASS_COLUMN)

# Columns derived during cleaning, shown with each sampled accident.
DERIVED_COLUMNS = ("mes_nome", "faixa_horaria", "fim_de_semana", "elegivel_modelo")

# Predicates for known raw data issues in an accident's first row; one accident is sampled for each.
SAMPLE_CRITERIA = (
    f"{split_and_trim('tracado_via')} <> sort_array(array_distinct({split_and_trim('tracado_via')}))",
    "condicao_metereologica = 'Ignorado'",
    is_in(f"lower({trim('sentido_via')})", ("não informado", "nao informado")),
    f"uso_solo = {literal(YES)}",
    f"dia_semana IN ('sábado', 'domingo') AND {CLASS_COLUMN} = {literal(FATAL)}",
)


def get_first_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Return the compared columns of the first raw row per id, with missing markers set to null."""
    with_id_df = nullify_missing_markers(raw_df, ["id"]).filter("id IS NOT NULL")
    return nullify_missing_markers(
        rollup.first_rows(with_id_df, ["id"], "linha_origem", COMPARED_COLUMNS),
        COMPARED_COLUMNS,
    )


def find_changed_cells(first_rows_df: DataFrame, base_df: DataFrame) -> DataFrame:
    """Diff :func:`get_first_raw_rows` against the base table, with the rule behind each change."""
    raw_df = project(
        first_rows_df, "id", **{f"raw_{name}": name for name in COMPARED_COLUMNS}
    )
    unpivot_expr = inline(
        struct(
            coluna=literal(name),
            antes=f"raw_{name}",
            depois=name,
            regra=literal(
                TEXT_CLEANUP_RULE
                if name in _TEXT_CLEANUP_ONLY_COLUMNS
                else get_category_rule(name)
            ),
        )
        for name in COMPARED_COLUMNS
    )
    comparison_df = base_df.join(raw_df.hint("merge"), "id").selectExpr(
        "id", unpivot_expr
    )
    return project(
        comparison_df.filter("NOT (antes <=> depois)"),
        "id",
        "coluna",
        antes=abbreviate("antes", 26),
        depois=abbreviate("depois", 26),
        regra=f"IF(depois IS NULL, {literal(NULL_TOKEN_RULE)}, regra)",
    )


def select_sample_ids(
    first_rows_df: DataFrame, criteria: Sequence[str] = SAMPLE_CRITERIA
) -> dict[int, str]:
    """Deterministically sample one distinct id per criterion, spread evenly over the id range.

    Of the n unselected ids that match criterion k of m, select the one at index
    ``n * (k + 1) // (m + 1)`` in id order. Earlier selections shift that index by less than m,
    so Spark ranks all candidates and only the few rows around each target index are collected.
    """
    num_criteria = len(criteria)
    flagged_df = project(first_rows_df, "id", meets=f"array({', '.join(criteria)})")
    candidates_df = flagged_df.selectExpr(
        "*", "posexplode(meets) AS (criterion, met)"
    ).filter("met")
    ranked_df = with_global_row_number(
        candidates_df.sort("criterion", *id_sort_keys("id"))
    )
    position_ranges = sorted(
        aggregate(
            ranked_df, ["criterion"], start="min(position)", n="count(*)"
        ).collect()
    )
    range_predicates = [
        f"(criterion = {k} AND abs(position - {start + n * (k + 1) // (num_criteria + 1)}) <= {num_criteria})"
        for k, start, n in position_ranges
    ]
    nearby_rows = ranked_df.filter(" OR ".join(range_predicates) or "FALSE").collect()
    rows_by_position = {row.position: row for row in nearby_rows}

    samples: dict[int, Row] = {}
    for k, start, n in position_ranges:
        already_selected = sorted(
            (sample for sample in samples.values() if sample.meets[k]), key=_id_sort_key
        )
        if n == len(already_selected):
            continue
        position = start + (n - len(already_selected)) * (k + 1) // (num_criteria + 1)
        for selected_row in already_selected:
            position += _id_sort_key(selected_row) <= _id_sort_key(
                rows_by_position[position]
            )
        samples[k] = rows_by_position[position]
    return {k: sample.id for k, sample in samples.items()}


def _id_sort_key(row: Row) -> tuple[int, str]:
    return len(row.id), row.id
