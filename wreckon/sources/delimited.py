"""Delimited text I/O for datasets: UTF-8, semicolons, decimal commas, and minimal quoting."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wreckon.config import ColumnSpec
from wreckon.errors import InputError
from wreckon.functions.dates import to_date, valid_time
from wreckon.functions.numbers import to_integer, to_number
from wreckon.functions.sql import (
    array,
    assign,
    transform_array,
    let,
    literal,
    names_where,
    project,
    quoted,
)
from wreckon.operators.ranking import (
    INDEX_IN_PARTITION,
    id_sort_keys,
    with_global_row_number,
)
from wreckon.sources import files, scratch
from wreckon.sources.tables import require_columns, create_small_dataframe

READ_OPTIONS = {
    "sep": ";",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "header": "true",
}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_NEEDS_QUOTES_PATTERN = literal(r'[;"\r\n]')
_TYPE_PARSERS = {
    "data": to_date,
    "hora": valid_time,
    "inteiro": to_integer,
    "decimal": lambda cell: f"CAST({to_number(cell)} AS DECIMAL(18, 8))",
}


def format_as_strings(df: DataFrame) -> DataFrame:
    """Cast every column to a string, as it would appear in an export."""
    return project(
        df, **{name: f"CAST({quoted(name)} AS STRING)" for name in df.columns}
    )


def line(columns: Sequence[str]) -> str:
    """Build SQL that serializes a row, without a line terminator. Nulls become empty fields."""

    def quote_if_needed(cell: str) -> str:
        quoted_cell = f"""concat('"', replace({cell}, '"', '""'), '"')"""
        return f"IF({cell} RLIKE {_NEEDS_QUOTES_PATTERN}, {quoted_cell}, {cell})"

    def join_cells(cells: str) -> str:
        any_needs_quotes = f"concat_ws('', {cells}) RLIKE {_NEEDS_QUOTES_PATTERN}"
        return f"array_join(IF({any_needs_quotes}, {transform_array(cells, quote_if_needed)}, {cells}), ';', '')"

    return let(array(f"CAST({quoted(name)} AS STRING)" for name in columns), join_cells)


def write_sorted(
    df: DataFrame,
    columns: Sequence[str],
    folder: str,
    include_bom: bool = False,
    include_row_numbers: bool = False,
) -> DataFrame:
    """Write ``df`` as delimited files that are globally sorted by id when read in filename order.

    Each file covers one id range and starts with the header, optionally preceded by a byte order
    mark for spreadsheet programs. Returns each ``id`` with its serialized line, ``texto``.
    ``include_row_numbers`` adds the row number as ``posicao``, which requires a checkpoint.
    """
    require_columns(df, columns, "the exported base")
    # Materialize the lines first: a range sort scans its input twice, once for sampling.
    unsorted_df = scratch.materialize(project(df, "id", texto=line(columns)))
    sorted_df = unsorted_df.sort(id_sort_keys("id"))
    if include_row_numbers:
        sorted_df = project(
            with_global_row_number(sorted_df), "id", posicao="position", texto="texto"
        )

    header = (BYTE_ORDER_MARK if include_bom else "") + ";".join(columns)
    if unsorted_df.isEmpty():
        output_df = create_small_dataframe(
            df.sparkSession, [{"value": header}], "value STRING"
        )
    else:
        with_header_sql = f"concat({literal(header)}, '\\n', texto)"
        output_df = project(
            sorted_df, value=f"IF({INDEX_IN_PARTITION} = 0, {with_header_sql}, texto)"
        )
    output_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(folder)
    return sorted_df


def write_report(report: DataFrame, folder: str) -> None:
    """Write a report as CSV for spreadsheets, with decimal commas and complex types as JSON."""
    column_exprs = {}
    for name, dtype in report.dtypes:
        column_exprs[name] = quoted(name)
        if dtype.startswith(("array", "map", "struct")):
            column_exprs[name] = f"to_json({quoted(name)})"
        elif dtype.startswith(("double", "decimal")):
            column_exprs[name] = f"replace(CAST({quoted(name)} AS STRING), '.', ',')"
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    project(report, **column_exprs).write.mode("overwrite").options(
        **READ_OPTIONS, **whitespace_options
    ).csv(folder)


def describe(columns: Sequence[ColumnSpec]) -> dict:
    """Return each column's type, role and nullability, since text files carry no schema."""
    return {
        column.name: {
            "tipo": column.kind,
            "papel": column.role,
            "nulo_permitido": column.nullable,
        }
        for column in columns
    }


def read_header(spark: SparkSession, path: str) -> str:
    """Return the raw header line of an export, with any byte order mark removed."""
    first_row = spark.read.text(files.require_path(spark, path)).first()
    if first_row is None:
        raise InputError(f"input is empty: {path}")
    return first_row.value.removeprefix(BYTE_ORDER_MARK)


def read_cells(
    spark: SparkSession, path: str, columns: Sequence[str] = (), multiline: bool = True
) -> DataFrame:
    """Read an export as raw strings, without trimming, casting, or treating ``NA`` as null.

    Returns the header's columns or, if given, exactly ``columns``, with missing ones set to null.
    For duplicate column names, the first occurrence is used. Disable ``multiline`` when no cell
    contains a line break, as in a cleaned dataset, to read large files in parallel splits.

    A row with the wrong number of fields fails any job that reads all columns. So does a file
    whose header differs from the first file's, provided that header has valid, unique names.
    """
    header_names = read_header(spark, path).split(";")
    name_counts = Counter(name.lower() for name in header_names)
    field_names = [
        (
            name
            if name.isidentifier() and name_counts[name.lower()] == 1
            else f"column {index}"
        )
        for index, name in enumerate(header_names)
    ]
    reader = spark.read.schema(
        StructType([StructField(field, StringType()) for field in field_names])
    )
    reader = reader.options(
        **READ_OPTIONS,
        multiLine=multiline,
        mode="FAILFAST",
        enforceSchema=field_names != header_names,
    )
    column_exprs = {
        name: (
            quoted(field_names[header_names.index(name)])
            if name in header_names
            else "CAST(NULL AS STRING)"
        )
        for name in columns or filter(None, header_names)
    }
    return project(reader.csv(path), **column_exprs)


def apply_types(
    df: DataFrame, columns: Sequence[ColumnSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse strings to their declared types; ``falhas`` lists the non-empty fields that failed."""
    parse_exprs = {
        column.name: _TYPE_PARSERS[column.kind](quoted(column.name))
        for column in columns
        if column.kind in _TYPE_PARSERS
    }
    parsed_df = assign(
        df, **{f"_typed_{name}": expr for name, expr in parse_exprs.items()}
    )
    column_exprs = {
        name: (
            quoted(f"_typed_{name}")
            if name in parse_exprs
            else f"nullif({quoted(name)}, '')"
        )
        for name in (column.name for column in columns)
    }
    failure_conditions = {
        name: f"{quoted(name)} <> '' AND {column_exprs[name]} IS NULL"
        for name in parse_exprs
    }
    return project(
        parsed_df, *keep, **column_exprs, falhas=names_where(failure_conditions)
    )
