"""Maintain one current row per accident from raw rows that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents import cleaning
from wreckon.accidents.standardization import with_accident_id
from wreckon.config import Config
from wreckon.functions.sql import aggregate, assign, project
from wreckon.operators.joins import LookupTable, union_all
from wreckon.plans.merge import ACCIDENT_RANGES
from wreckon.schema import (
    ACCIDENT_ATTRIBUTES,
    CLASS_COLUMN,
    INDICATORS,
    RAW_FIELDS,
    RAW_ROWS_DDL,
)
from wreckon.session import run_concurrently
from wreckon.sources import scratch
from wreckon.sources.tables import create_small_dataframe, write_table
from wreckon.sources.versioned import VersionedTables
from wreckon.streaming.runner import Arrivals

_KEY_COLUMNS = ["accident"]
_FACT_FIELDS = ("id", *ACCIDENT_ATTRIBUTES, "pesid", "id_veiculo", *INDICATORS)
_OUTPUT_COLUMNS = (
    CLASS_COLUMN,
    "qtd_pessoas",
    "qtd_feridos",
    "qtd_mortos",
    "qtd_veiculos",
)


def upsert_accidents(
    spark: SparkSession, arrivals: Arrivals, config: Config, output: str
) -> DataFrame:
    """Upsert into the accident table under ``output`` and return it once the stream catches up.

    An accident's state can be too large for a single task, so it is stored in a ``facts`` table
    rather than as per-key streaming state. That table holds the raw rows, deduplicated to remove
    the fan-out over causes and events. Each micro-batch re-aggregates only the affected accidents.
    Rows without an id are written to ``without_id``.
    """
    store = VersionedTables(
        spark, f"{output}/table", _KEY_COLUMNS, ("accidents", "facts"), ACCIDENT_RANGES
    )

    def update_accidents(batch_df: DataFrame, batch_id: int) -> None:
        facts_df = project(batch_df, *_KEY_COLUMNS, *_FACT_FIELDS, "linha_origem")
        if store.next_version:
            affected_keys = LookupTable(
                facts_df.select(_KEY_COLUMNS).distinct(), _KEY_COLUMNS
            )
            facts_df = union_all(facts_df, store.read("facts", affected_keys))
        facts_df = aggregate(
            facts_df, [*_KEY_COLUMNS, *_FACT_FIELDS], linha_origem="min(linha_origem)"
        )
        store.write(
            batch_id,
            "accidents",
            _build_current_rows(store.write(batch_id, "facts", facts_df), config),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < store.next_version:
            return
        keyed_df = with_accident_id(batch_df, config)
        missing_id_df = keyed_df.filter("accident IS NULL").drop("accident")
        with scratch.released_afterwards(spark):
            run_concurrently(
                batch_df.sparkSession,
                lambda: update_accidents(
                    keyed_df.filter("accident IS NOT NULL"), batch_id
                ),
                lambda: write_table(
                    missing_id_df, f"{output}/without_id/batch={batch_id}"
                ),
            )
            store.commit(batch_id)

    stream_df = arrivals.read(spark, RAW_ROWS_DDL)
    arrivals.drive(spark, stream_df.writeStream.foreachBatch(process_batch), output)
    if store.next_version == 0:
        return _build_current_rows(
            create_small_dataframe(spark, [], RAW_ROWS_DDL), config
        ).drop("accident")
    return store.read("accidents").drop("accident")


def _build_current_rows(facts_df: DataFrame, config: Config) -> DataFrame:
    null_columns = {
        name: "CAST(NULL AS STRING)" for name in RAW_FIELDS if name not in _FACT_FIELDS
    }
    return project(
        cleaning.summarize(assign(facts_df, **null_columns), config),
        "id",
        accident="id",
        situacao="IF(kept, 'mantida', 'quarentena')",
        **{name: f"IF(kept, {name}, NULL)" for name in _OUTPUT_COLUMNS},
    )
