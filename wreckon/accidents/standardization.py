"""Row-level standardization of raw values, with an audit trail.

Each value goes through these steps in order: nullify missing-value markers, clean the text, nullify
field-specific null tokens, map to the canonical label, and nullify out-of-range ages. Nothing is
imputed, and unmapped labels are preserved so that validation can detect them.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wreckon.config import Config, RawField
from wreckon.functions.numbers import to_number
from wreckon.functions.sql import (
    aggregate,
    array,
    assign,
    case,
    transform_array,
    let,
    literal,
    is_in,
    project,
    quoted,
    struct,
    text_array,
)
from wreckon.functions.text import (
    all_clean,
    as_read,
    by_fold,
    components,
    empty_as_null,
    fold,
    is_plain,
    full_match,
    tidy,
    build_spelling_map,
)
from wreckon.operators.joins import LookupTable
from wreckon.operators.profiling import melt
from wreckon.schema import RAW_FIELDS
from wreckon.sources import scratch

ROAD_LAYOUT_COLUMN = "tracado_via"
MAX_AGE = 120

# Rule names as they appear in the audit; other category maps are named "mapa_<field>".
TEXT_CLEANUP_RULE = "limpeza_texto"
NULL_TOKEN_RULE = "token_ausencia"
AGE_RULE = "idade_fora_de_0_120"
_CATEGORY_RULES = {
    ROAD_LAYOUT_COLUMN: "ordenacao_componentes",
    "uf": "uf_em_maiusculas",
    "uso_solo": "mapa_uso_solo_dicionario",
}


class _Step(NamedTuple):
    """A step applied after text cleanup: a rule name and a function that rewrites a value's SQL."""

    rule: str
    rewrite: Callable[[str], str]


def nullify_missing_markers(
    rows: DataFrame, fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Replace missing-value markers in ``fields`` with null, leaving other values unchanged."""
    return assign(rows, **{name: as_read(quoted(name)) for name in fields})


def clean_text_fields(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Nullify missing-value markers and clean the text of a few ``fields``; needs no config."""
    return assign(rows, **{name: _clean_field(name) for name in fields})


def standardize(rows: DataFrame, config: Config) -> DataFrame:
    """Standardize the raw fields in ``rows`` without a shuffle; other columns pass through."""
    steps = _build_steps_by_field(config)
    fields = [name for name in rows.columns if name in steps]
    columns = {name: quoted(name) for name in rows.columns}
    for index, name in enumerate(fields):
        columns[name] = _apply_steps(steps[name], _get_cleaned_cell(name, index))
    return project(_with_cleaned_row(rows, fields), **columns)


def with_accident_id(rows: DataFrame, config: Config) -> DataFrame:
    """Add the standardized id as ``accident``, leaving the raw fields unchanged."""
    return assign(
        rows,
        accident=_apply_steps(_build_steps_by_field(config)["id"], _clean_field("id")),
    )


def filter_accidents(
    rows: DataFrame, config: Config, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a highly selective ``filter_fn`` to the result of :func:`with_accident_id`.

    ``filter_fn`` must retain rows with a null ``accident``. It first runs inside the scan, where
    ids that need cleaning are treated as null, so only the remaining rows are copied out.
    """
    return filter_fn(
        with_accident_id(filter_fn(_with_fast_path_id(rows, config)), config)
    )


def prefilter_by_ids(
    rows: DataFrame, config: Config, ids: LookupTable, or_condition: str = "FALSE"
) -> DataFrame:
    """Apply :func:`with_accident_id` to a superset of the rows matching ``ids`` or ``or_condition``.

    If ``ids`` can be broadcast, the lookup runs inside the scan so that few rows are copied out.
    """
    if ids.is_small:
        ids_df = broadcast(project(ids.table, "accident", _listed="TRUE"))
        joined_df = _with_fast_path_id(rows, config).join(ids_df, "accident", "left")
        rows = project(
            joined_df.filter(f"_listed OR accident IS NULL OR {or_condition}"),
            *rows.columns,
        )
    return with_accident_id(rows, config)


def get_category_rule(field: str) -> str:
    """Return the audit rule name for a field's category mapping."""
    return _CATEGORY_RULES.get(field, f"mapa_{field}")


def audit(rows: DataFrame, config: Config) -> DataFrame:
    """Return one record per change made by a cleaning step, with the before and after values."""
    steps = _build_steps_by_field(config)
    step_exprs = {}
    step_changes = []
    standardized_exprs = {}
    for index, field in enumerate(steps):
        before_col = f"_before_{index}"
        value = _get_cleaned_cell(field, index)
        if steps[field]:
            step_exprs[before_col] = value
        for step in steps[field]:
            after_col = f"_after_{len(step_exprs)}"
            step_exprs[after_col] = value = step.rewrite(value)
            step_changes.append(
                _build_audit_record(literal(field), step.rule, before_col, after_col)
            )
            before_col = after_col
        standardized_exprs[field] = value

    cleanup_record = _build_audit_record(
        f"{text_array(steps)}[place]", TEXT_CLEANUP_RULE, "cell", "_tidied[place]"
    )
    original_cells = f"slice(_tidied, {len(steps) + 1}, {len(steps)})"
    cleanup_changes = f"transform({original_cells}, (cell, place) -> {cleanup_record})"
    steps_df = assign(
        _with_cleaned_row(rows, list(steps)),
        id_origem=standardized_exprs["id"],
        **step_exprs,
    )
    all_changes = f"concat(coalesce({cleanup_changes}, array()), {array(step_changes)})"
    changes = f"inline(array_compact({all_changes}))"
    return project(
        steps_df.selectExpr("*", changes),
        "linha_origem",
        "coluna",
        "regra",
        "arquivo_origem",
        "id_origem",
        "valor_anterior",
        "valor_posterior",
    )


def count_changes(audit_df: DataFrame) -> DataFrame:
    """Count changed values, nullified values and affected accidents per rule and field."""
    return aggregate(
        audit_df,
        ["regra", "coluna"],
        celulas="count(*)",
        anuladas="count_if(valor_posterior IS NULL)",
        ocorrencias="count(DISTINCT id_origem)",
    )


def layout_labels(rows: DataFrame, config: Config, weight: str = "1L") -> DataFrame:
    """Map each road layout spelling to its canonical label, weighting row counts by ``weight``."""
    spellings_df = clean_text_fields(
        aggregate(rows, [ROAD_LAYOUT_COLUMN], linhas=f"sum({weight})"),
        [ROAD_LAYOUT_COLUMN],
    )
    mapped_df = project(
        aggregate(spellings_df, [ROAD_LAYOUT_COLUMN], linhas="sum(linhas)"),
        original=ROAD_LAYOUT_COLUMN,
        canonico=_normalize_layout(
            ROAD_LAYOUT_COLUMN, config.category_maps.get(ROAD_LAYOUT_COLUMN, {})
        ),
        linhas="linhas",
    )
    mapped_df = scratch.materialize(mapped_df).filter("canonico IS NOT NULL")
    spelling_counts = LookupTable(
        aggregate(mapped_df, ["canonico"], grafias="count(*)"), ["canonico"]
    )
    return spelling_counts.attach(mapped_df)


def find_unmapped_categories(rows: DataFrame, config: Config) -> DataFrame:
    """Find standardized values and layout components that are not canonical labels of their field."""
    category_maps = config.category_maps
    combinations_df = aggregate(rows, list(category_maps), linhas="count(*)")
    melted_df = melt(
        standardize(combinations_df, config), list(category_maps), keep=["linhas"]
    )
    value_counts_df = aggregate(
        melted_df.filter("valor IS NOT NULL"), ["coluna", "valor"], linhas="sum(linhas)"
    )

    parts = f"IF(coluna = {literal(ROAD_LAYOUT_COLUMN)}, {components('valor')}, array(valor))"
    labels = case(
        {
            f"coluna = {literal(name)}": text_array(category_maps[name].values())
            for name in category_maps
        }
    )
    unmapped_df = project(
        value_counts_df,
        "coluna",
        "linhas",
        spellings=f"array_except({parts}, {labels})",
    )
    unmapped_df = assign(unmapped_df, folds=transform_array("spellings", fold))
    unmapped_df = unmapped_df.selectExpr("*", "posexplode(folds) AS (place, chave)")
    return aggregate(
        unmapped_df,
        ["coluna", "chave"],
        linhas="sum(IF(array_position(folds, chave) = place + 1, linhas, 0))",
        grafias="count(DISTINCT spellings[place])",
        exemplo="min(spellings[place])",
    )


def fields_for_review(rows: DataFrame) -> DataFrame:
    """Return a review record per out-of-range age; the source row is retained with a null age."""
    ages_df = clean_text_fields(
        project(rows, "linha_origem", "id", "pesid", "idade"), ["idade"]
    )
    return project(
        clean_text_fields(
            ages_df.filter(_is_age_out_of_range("idade")), ["id", "pesid"]
        ),
        "linha_origem",
        "id",
        "pesid",
        coluna="'idade'",
        valor_original="idade",
        motivo=literal(f"idade fora do intervalo plausivel 0-{MAX_AGE}"),
        acao="'valor convertido em ausencia; registro mantido na base'",
    )


def needs_review() -> str:
    """Return a SQL predicate matching the raw rows reported by :func:`fields_for_review`."""
    return f"{may_be_invalid_age('idade')} AND {let(_clean_field('idade'), _is_age_out_of_range)}"


def may_be_invalid_age(value: str) -> str:
    """Return a cheap prefilter matching every invalid age, raw or cleaned, with few false positives."""
    return f"(octet_length({value}) > 2 OR startswith({value}, '-'))"


def _with_fast_path_id(rows: DataFrame, config: Config) -> DataFrame:
    """Add ``accident`` as :func:`with_accident_id` does, but use null for ids that need cleaning."""
    standardized_id = _apply_steps(_build_steps_by_field(config)["id"], "id")
    return assign(rows, accident=f"IF({is_plain('id')}, {standardized_id}, NULL)")


def _clean_field(field: str) -> str:
    value = quoted(field)
    return f"IF({is_plain(value)}, {value}, {tidy(as_read(value))})"


def _with_cleaned_row(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the array ``_tidied``: the cleaned values of ``fields``, then their pre-cleanup values.

    Missing-value markers are nullified in both halves. The array is null if the row needs no
    cleaning, which a single regex match establishes for nearly every row.
    """
    values = [quoted(name) for name in fields] or ["''"]

    def concat_cleaned_and_original(original: str) -> str:
        cleaned = transform_array(
            original, lambda cell: f"IF(NOT {is_plain(cell)}, {tidy(cell)}, {cell})"
        )
        return f"concat({cleaned}, {original})"

    cleanup_expr = let(
        transform_array(array(values), as_read), concat_cleaned_and_original
    )
    return assign(rows, _tidied=f"IF({all_clean(values)}, NULL, {cleanup_expr})")


def _get_cleaned_cell(field: str, index: int) -> str:
    """Return SQL for a field's cleaned value; requires :func:`_with_cleaned_row` to be applied first."""
    return f"IF(_tidied IS NULL, {as_read(quoted(field))}, _tidied[{index}])"


def _build_audit_record(field: str, rule: str, before: str, after: str) -> str:
    """Return SQL for an audit record, which is null if the value is unchanged."""
    record = struct(
        coluna=field, regra=literal(rule), valor_anterior=before, valor_posterior=after
    )
    return f"IF({before} <=> {after}, NULL, {record})"


def _apply_steps(steps: Sequence[_Step], value: str) -> str:
    for step in steps:
        value = step.rewrite(value)
    return value


def _build_steps_by_field(config: Config) -> dict[str, list[_Step]]:
    return {
        field.name: list(_build_steps(field, config.category_maps.get(field.name, {})))
        for field in config.dictionary
    }


def _build_steps(field: RawField, labels: Mapping[str, str]) -> Iterator[_Step]:
    def map_label(value: str) -> str:
        return by_fold(value, labels) if labels else value

    rule = get_category_rule(field.name)
    null_tokens = field.absence_tokens
    if null_tokens:
        yield _Step(
            NULL_TOKEN_RULE,
            lambda value: f"IF({is_in(value, null_tokens)}, NULL, {value})",
        )
    if field.name == ROAD_LAYOUT_COLUMN:
        yield _Step(rule, partial(_normalize_layout, labels=labels))
    elif field.name == "uf":
        yield _Step(rule, lambda value: f"upper({map_label(value)})")
    elif labels:
        yield _Step(rule, map_label)
    if field.name == "idade":
        yield _Step(
            AGE_RULE, lambda value: f"IF({_is_age_out_of_range(value)}, NULL, {value})"
        )


def _normalize_layout(value: str, labels: Mapping[str, str]) -> str:
    """Return SQL for a cleaned layout's sorted, deduplicated labels; null if it has no components."""
    branches = {f"NOT contains({value}, ';')": by_fold(value, labels)}
    spelling_map = build_spelling_map(labels)
    if canonical_labels := [
        re.escape(spelling)
        for spelling in spelling_map
        if spelling_map[spelling] == spelling and ";" not in spelling
    ]:
        # Fast path: canonical labels without duplicates only need sorting.
        label_pattern = f"({'|'.join(canonical_labels)})"
        has_distinct_labels = full_match(
            value, rf"(?:{label_pattern};(?!.*\1))++{label_pattern}"
        )
        branches[has_distinct_labels] = (
            f"concat_ws(';', sort_array(split({value}, ';')))"
        )
    mapped = transform_array(components(value), partial(by_fold, labels=labels))
    joined = f"array_join(sort_array(array_distinct({mapped})), ';')"
    return case(branches, otherwise=empty_as_null(joined))


def _is_age_out_of_range(value: str) -> str:
    """Return a SQL predicate for numeric text outside the valid age range; two digits never match."""
    out_of_range = let(to_number(value), lambda age: f"{age} < 0 OR {age} > {MAX_AGE}")
    return f"({may_be_invalid_age(value)} AND {out_of_range})"
