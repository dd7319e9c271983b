"""SQL identifier and literal escaping, expression builders, and DataFrame helpers that take SQL."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float | date | None) -> str:
    """Convert a Python constant to a SQL literal; a float becomes the exact decimal of its repr."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        )
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{Decimal(repr(value)):f}BD"
    return str(value)


def constant(value: list | dict, ddl: str) -> Column:
    """Build a nested literal of type ``ddl``, sent to the JVM in one call regardless of its size."""
    return from_json(lit(json.dumps(value)), ddl, {"mode": "FAILFAST"})


def array(elements: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(elements)})"


def text_array(values: Iterable[str]) -> str:
    """Build an array literal typed as ``ARRAY<STRING>``, even when ``values`` is empty."""
    return f"CAST({array(map(literal, values))} AS ARRAY<STRING>)"


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an IN predicate over the constant ``choices``; FALSE if there are none."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def map_lookup(key: str, mapping: Mapping[str, str]) -> str:
    """Look up ``key`` in a small constant ``mapping``; null if the key is missing."""
    entries = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
    )
    return (
        f"try_element_at(map({entries}), {key})" if entries else "CAST(NULL AS STRING)"
    )


def case(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the result of the first matching branch."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def let(value: str, body: Callable[[str], str]) -> str:
    """Bind an expensive ``value`` so it is evaluated once, however often ``body`` references it."""
    return f"transform(array({value}), bound -> {body('bound')})[0]"


def codegen_barrier(value: str) -> str:
    """Wrap a cheap ``value`` to exclude the enclosing projection from whole-stage codegen.

    When fused into one method, the code for forty columns exceeds the JVM's JIT size limit and runs
    as interpreted bytecode. A standalone projection is split into small methods instead.
    """
    return let(value, lambda x: x)


def transform_array(array_expr: str, transform_fn: Callable[[str], str]) -> str:
    """Apply ``transform_fn`` to each element of an array.

    For an array of forty columns, this keeps the query plan and generated code as small as for a
    single column.
    """
    return f"transform({array_expr}, element -> {transform_fn('element')})"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, in order; null is treated as false."""
    name_exprs = [
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    ]
    return f"array_compact({array(name_exprs)})" if name_exprs else text_array(())


def array_duplicates(array_expr: str) -> str:
    """Return the sorted, distinct elements that occur more than once in an array."""
    duplicates = f"filter({array_expr}, (name, index) -> array_position({array_expr}, name) <= index)"
    return f"sort_array(array_distinct({duplicates}))"


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def inline(structs: Iterable[str]) -> str:
    """Build a generator expression that explodes each row into one row per struct."""
    return f"inline({array(structs)})"


def project(df: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns followed by the named ``expressions``."""
    return df.selectExpr(*map(quoted, kept), *_to_aliased_sql(expressions))


def assign(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Replace existing columns and append new ones in a single projection, preserving order."""
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *_to_aliased_sql(expressions))
    return project(df, **{name: quoted(name) for name in df.columns} | expressions)


def compute_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Append expensive columns that downstream steps filter on or explode, evaluating them once.

    With :func:`assign`, predicate pushdown would copy their expressions into the filter and
    evaluate them twice. The optimizer does not push a filter through a generator that produces
    its input.
    """
    return df.selectExpr("*", inline([struct(**expressions)]))


def aggregate(
    df: DataFrame, keys: Sequence[str] = (), /, **aggregations: str
) -> DataFrame:
    """Group by ``keys`` and compute named aggregate expressions."""
    return df.groupBy(*map(quoted, keys)).agg(*to_aliased_columns(**aggregations))


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns."""
    return [expr(expression) for expression in _to_aliased_sql(expressions)]


def _to_aliased_sql(expressions: Mapping[str, str]) -> list[str]:
    return [
        sql if sql == quoted(name) else f"{sql} AS {quoted(name)}"
        for name, sql in expressions.items()
    ]
