"""Parse the lines of raw Latin-1 files into string fields.

The input has one row per line: ``linha_origem``, ``arquivo`` and the bytes in ``conteudo``. Each
file has its own header, so field positions are resolved from a per-file layout.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wreckon.config import RawField
from wreckon.functions.sql import (
    aggregate,
    assign,
    case,
    compute_once,
    transform_array,
    let,
    literal,
    map_lookup,
    project,
    array_duplicates,
    text_array,
)
from wreckon.functions.text import as_read, full_match
from wreckon.operators.joins import LookupTable
from wreckon.schema import RAW_FIELDS
from wreckon.session import repartition_small_scan

# A field is either fully double-quoted, with inner quotes doubled, or contains no quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = '[^";]*+'
_FIELD = f'(?>"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_LINE = f"{_FIELD}(?:;{_FIELD})*+"
_STANDARD_LINE = f"{_FIELD}(?:;{_FIELD}){{{len(RAW_FIELDS) - 1}}}+"
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?+;'


_IS_DATA_LINE = "linha_origem > header_line AND length(conteudo) > 0"
_HEADER_CHECK_COLUMNS = (
    "arquivo",
    "colunas",
    "renomeadas",
    "ausentes",
    "extras",
    "repetidas",
    "aceito",
)


class ParsedFiles(NamedTuple):
    """Parsing results. Each non-blank data line is loaded, rejected, or part of a rejected file."""

    headers: DataFrame
    refused_files: DataFrame
    rows: DataFrame
    rejected_lines: DataFrame


def check_headers(lines_df: DataFrame, dictionary: Sequence[RawField]) -> DataFrame:
    """Validate each file's header, reporting renamed, missing, extra and duplicate columns."""
    return project(
        _with_header_checks(_get_header_lines(lines_df), dictionary),
        *_HEADER_CHECK_COLUMNS,
    )


def parse_files(lines_df: DataFrame, dictionary: Sequence[RawField]) -> ParsedFiles:
    """Parse lines into the data dictionary's fields, quarantining invalid files and lines.

    ``lines_df`` must also contain ``recebido_em``, which is passed through to the parsed rows.
    """
    fields = [field.name for field in dictionary]
    layout_lookup = _build_layout_lookup(lines_df, dictionary)
    data_lines_df = _with_layout(lines_df, layout_lookup).filter(
        f"aceito AND {_IS_DATA_LINE}"
    )
    headers_df = project(layout_lookup.table, *_HEADER_CHECK_COLUMNS)
    return ParsedFiles(
        headers_df,
        _get_rejected_files(headers_df),
        _parse_valid_lines(data_lines_df, fields),
        _get_rejected_lines(data_lines_df),
    )


def reconcile_line_counts(
    lines_df: DataFrame, dictionary: Sequence[RawField]
) -> DataFrame:
    """Count each file's non-header lines by status: loaded, rejected, in a rejected file, or blank."""
    status_expr = case(
        {
            "linha_origem = header_line": "NULL",
            f"NOT ({_IS_DATA_LINE})": "'em_branco'",
            "NOT aceito": "'recusadas'",
            f"{_rejection_reason()} IS NOT NULL": "'rejeitadas'",
        },
        otherwise="'carregadas'",
    )
    status_df = project(
        _with_layout(lines_df, _build_layout_lookup(lines_df, dictionary)),
        "arquivo",
        fate=status_expr,
    )
    statuses = ("carregadas", "rejeitadas", "recusadas", "em_branco")
    count_exprs = {status: f"count_if(fate = {literal(status)})" for status in statuses}
    return aggregate(status_df, ["arquivo"], linhas="count(fate)", **count_exprs)


def _build_layout_lookup(
    lines_df: DataFrame, dictionary: Sequence[RawField]
) -> LookupTable:
    """Build a per-file lookup of header checks and dictionary field positions (``places``)."""
    fields = text_array(field.name for field in dictionary)
    positions_expr = transform_array(
        fields, lambda field: f"int(array_position(names, {field})) - 1"
    )
    headers_df = _with_header_checks(_get_header_lines(lines_df), dictionary)
    return LookupTable(
        project(
            headers_df, *_HEADER_CHECK_COLUMNS, "header_line", places=positions_expr
        ),
        ["arquivo"],
    )


def _with_layout(lines_df: DataFrame, layout_lookup: LookupTable) -> DataFrame:
    return assign(
        layout_lookup.attach(repartition_small_scan(lines_df)),
        text=_decode_latin1("conteudo"),
    )


def _parse_valid_lines(data_lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    def reorder_fields(cells: str) -> str:
        values = transform_array("places", lambda index: as_read(f"{cells}[{index}]"))
        return f"IF(size({cells}) = colunas, {values}, NULL)"

    split_df = compute_once(
        data_lines_df, cells=let(_split_fields("text"), reorder_fields)
    )
    field_exprs = {name: f"cells[{index}]" for index, name in enumerate(fields)}
    lineage = {"arquivo_origem": "arquivo", "recebido_em": "recebido_em"}
    return project(
        split_df.filter("cells IS NOT NULL"), "linha_origem", **lineage, **field_exprs
    )


def _get_rejected_lines(data_lines_df: DataFrame) -> DataFrame:
    rejected_df = assign(data_lines_df, motivo=_rejection_reason()).filter(
        "motivo IS NOT NULL"
    )
    return project(rejected_df, "linha_origem", "arquivo", "motivo", "conteudo")


def _rejection_reason() -> str:
    field_count = f"regexp_count(concat(text, ';'), {literal(_NEXT_FIELD)})"
    return case(
        {
            f"colunas = {len(RAW_FIELDS)} AND {full_match('text', _STANDARD_LINE)}": "NULL",
            f"NOT {full_match('text', _LINE)}": "'linha malformada'",
            f"{field_count} <> colunas": "'numero de campos diferente do cabecalho'",
        }
    )


def _get_rejected_files(headers_df: DataFrame) -> DataFrame:
    reason_expr = case(
        {
            "colunas = 0": "'cabecalho malformado'",
            "size(repetidas) > 0": "'colunas repetidas'",
        },
        otherwise="'colunas ausentes'",
    )
    return project(
        headers_df.filter("NOT aceito"),
        "arquivo",
        "ausentes",
        "repetidas",
        motivo=reason_expr,
    )


def _get_header_lines(lines_df: DataFrame) -> DataFrame:
    return aggregate(
        lines_df,
        ["arquivo"],
        header="min_by(conteudo, linha_origem)",
        header_line="min(linha_origem)",
    )


def _with_header_checks(
    header_lines_df: DataFrame, dictionary: Sequence[RawField]
) -> DataFrame:
    renames = {alias: field.name for field in dictionary for alias in field.spellings}
    expected_columns = text_array(field.name for field in dictionary)
    headers_df = assign(
        header_lines_df,
        spelled=f"coalesce({_split_fields(_decode_latin1('header'))}, array())",
    )
    headers_df = assign(
        headers_df,
        names=f"transform(spelled, name -> coalesce({map_lookup('name', renames)}, name))",
    )
    headers_df = assign(
        headers_df,
        colunas="size(names)",
        renomeadas=f"sort_array(array_intersect(spelled, {text_array(renames)}))",
        ausentes=f"sort_array(array_except({expected_columns}, names))",
        extras=f"sort_array(array_except(names, {expected_columns}))",
        repetidas=array_duplicates("names"),
    )
    return assign(headers_df, aceito="size(ausentes) + size(repetidas) = 0")


def _decode_latin1(content: str) -> str:
    return f"decode({content}, 'ISO-8859-1')"


def _split_fields(text: str) -> str:
    """Build SQL that splits a line into unquoted fields, or returns null if it is malformed."""
    fields = f"regexp_extract_all(concat({text}, ';'), {literal(_NEXT_FIELD)}, 1)"
    unescaped = f"transform({fields}, field -> replace(field, '\"\"', '\"'))"
    return case(
        {
            f"NOT {full_match(text, _LINE)}": "NULL",
            f"contains({text}, '\"\"')": unescaped,
        },
        otherwise=fields,
    )
