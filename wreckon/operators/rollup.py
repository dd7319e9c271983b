"""Roll up fanned-out rows to one row per key, using partial aggregation before each shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wreckon.functions.sql import (
    aggregate,
    case,
    inline,
    literal,
    to_aliased_columns,
    names_where,
    project,
    quoted,
    struct,
)


def consolidate_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's non-null value per key, listing columns with several in ``conflicts``.

    Conflicts are detected by comparing the minimum and maximum, which avoids a distinct count.
    A conflicting column takes its minimum value.
    """
    min_exprs = {name: f"min({quoted(name)})" for name in columns}
    conflict_flags = {
        f"_differs_{name}": f"{min_exprs[name]} <> max({quoted(name)})"
        for name in columns
    }
    return project(
        aggregate(df, keys, **conflict_flags, **min_exprs),
        *keys,
        *columns,
        conflicts=names_where(
            {name: quoted(flag) for name, flag in zip(columns, conflict_flags)}
        ),
    )


def find_conflicting_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and conflicting ``coluna``, with its minimum and maximum values."""
    min_max_exprs = {
        f"_{agg_func}_{index}": f"{agg_func}({quoted(name)})"
        for index, name in enumerate(columns)
        for agg_func in ("min", "max")
    }
    unpivot_sql = inline(
        struct(
            coluna=literal(name),
            menor_valor=f"_min_{index}",
            maior_valor=f"_max_{index}",
        )
        for index, name in enumerate(columns)
    )
    min_max_df = aggregate(df, keys, **min_max_exprs).selectExpr(
        *map(quoted, keys), unpivot_sql
    )
    return min_max_df.filter("menor_valor <> maior_valor")


def first_rows(
    df: DataFrame, keys: Sequence[str], order_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the lowest ``order_column`` per key, preserving nulls."""
    first_row_sql = (
        f"min_by(struct({', '.join(map(quoted, columns))}), {quoted(order_column)})"
    )
    return aggregate(df, keys, _first=first_row_sql).selectExpr(
        *map(quoted, keys), "_first.*"
    )


def aggregate_by_entity(
    df: DataFrame, key: str, id_columns: Sequence[str], **measures: str
) -> DataFrame:
    """Aggregate by ``key`` and each ID column in a single shuffle, using grouping sets.

    ``entity`` names the ID column a row was grouped by; the other ID columns are null in that row.
    When the result is grouped by key, ``count(id_column)`` therefore gives a distinct count. The
    rows of a hot key can spread across as many tasks as it has entities.
    """
    grouping_sets = [[quoted(key), quoted(name)] for name in id_columns]
    entity_sql = case(
        {f"grouping({quoted(name)}) = 0": literal(name) for name in id_columns}
    )
    grouped = df.groupingSets(grouping_sets, quoted(key), *map(quoted, id_columns))
    return grouped.agg(*to_aliased_columns(entity=entity_sql, **measures))
