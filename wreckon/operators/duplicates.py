"""Duplicate detection, row hashes and order-independent fingerprints.

Nulls and empty strings are treated as equal throughout.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wreckon.functions.sql import aggregate, assign, quoted, codegen_barrier


def row_content_sql(
    columns: Sequence[str], read: Callable[[str], str] | None = None
) -> str:
    """Build SQL that serializes string ``columns`` into one BINARY value for row comparison.

    If given, ``read`` transforms each column expression first. Values are delimited by the byte
    0xFF, which never occurs in UTF-8, so two results are equal only when all their values are.
    Grouping by the result shuffles half as many bytes as grouping by the columns themselves.
    """
    column_exprs = (read(quoted(name)) if read else quoted(name) for name in columns)
    coalesced_sql = ", ".join(f"coalesce({expr}, '')" for expr in column_exprs)
    separator = codegen_barrier("CAST(X'FF' AS STRING)")
    return f"CAST(concat_ws({separator}, {coalesced_sql}) AS BINARY)"


def row_hash_sql(
    columns: Sequence[str], read: Callable[[str], str] | None = None
) -> str:
    """Build SQL for the SHA-256 of :func:`row_content_sql`.

    The 32-byte hash can be shuffled or stored instead of the full row.
    """
    return f"unhex(sha2({row_content_sql(columns, read)}, 256))"


def find_duplicate_groups(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    read: Callable[[str], str] | None = None,
    **measures: str,
) -> DataFrame:
    """Return one row per group of two or more rows with identical ``keys`` and ``columns``.

    The result has ``keys``, the serialized ``content``, the ``copies`` count and any ``measures``.
    """
    serialized_df = assign(df, content=row_content_sql(columns, read))
    return aggregate(
        serialized_df, [*keys, "content"], copies="count(*)", **measures
    ).filter("copies > 1")


def fingerprint_sql(line_sql: str) -> str:
    """Build a SQL aggregate summing the first 32 bits of each line's SHA-256 as an exact decimal."""
    leading_bits = (
        f"CAST(conv(left(sha2({line_sql}, 256), 8), 16, 10) AS DECIMAL(20, 0))"
    )
    return f"coalesce(sum({leading_bits}), 0)"
