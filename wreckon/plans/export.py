"""Export a base table as sorted delimited text."""

from pyspark.sql import DataFrame, SparkSession

from wreckon.config import Config
from wreckon.functions.sql import aggregate, assign, project
from wreckon.operators.duplicates import row_hash_sql
from wreckon.operators.joins import union_all
from wreckon.sources import delimited, files


def run(
    base: DataFrame,
    config: Config,
    output_dir: str,
    byte_order_mark: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Write data to ``text`` and the schema and read options to ``schema.json``; return the lines."""
    columns = [column.name for column in config.columns]
    lines_df = delimited.write_sorted(
        base, columns, f"{output_dir}/text", byte_order_mark, numbered
    )
    files.write_json(
        base.sparkSession,
        f"{output_dir}/schema.json",
        {
            "leitura": delimited.READ_OPTIONS
            | {"multiLine": "true", "inferSchema": "false"},
            "decimal": ",",
            "colunas": delimited.describe(config.columns),
        },
    )
    return lines_df


def check_round_trip(base: DataFrame, config: Config, output_dir: str) -> DataFrame:
    """Read back the export in ``output_dir`` as text and return a one-row comparison with ``base``.

    A row with any changed value counts as both missing (``perdidas``) and unexpected (``estranhas``).
    """
    columns = [column.name for column in config.columns]
    exported_df = delimited.read_cells(base.sparkSession, f"{output_dir}/text", columns)
    row_hashes_df = union_all(
        project(
            delimited.format_as_strings(base),
            row=row_hash_sql(columns),
            written="1L",
            reread="0L",
        ),
        project(exported_df, row=row_hash_sql(columns), written="0L", reread="1L"),
    )
    counts_df = aggregate(
        aggregate(row_hashes_df, ["row"], written="sum(written)", reread="sum(reread)"),
        escritas="coalesce(sum(written), 0)",
        relidas="coalesce(sum(reread), 0)",
        perdidas="coalesce(sum(greatest(written - reread, 0)), 0)",
        estranhas="coalesce(sum(greatest(reread - written, 0)), 0)",
    )
    return assign(counts_df, igual="perdidas + estranhas = 0")


def read_cleaned_export(
    spark: SparkSession, config: Config, output_dir: str
) -> DataFrame:
    """Read the export of a cleaned base as unparsed strings.

    Cleaned values contain no line breaks, so multiline parsing is disabled.
    """
    columns = [column.name for column in config.columns]
    return delimited.read_cells(spark, f"{output_dir}/text", columns, multiline=False)
