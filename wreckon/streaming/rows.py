"""Deduplicate and standardize a stream of raw rows, and append them to a table."""

from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents.standardization import standardize
from wreckon.config import Config
from wreckon.functions.sql import aggregate, assign, project
from wreckon.functions.text import as_read
from wreckon.operators import duplicates
from wreckon.operators.joins import LookupTable, union_all
from wreckon.schema import RAW_FIELDS, RAW_ROWS_DDL, build_string_ddl
from wreckon.sources import files, scratch
from wreckon.sources.tables import create_small_dataframe, write_table
from wreckon.streaming.runner import Arrivals

_ROW_DIGEST = duplicates.row_hash_sql(RAW_FIELDS, as_read)
_MARK = f"xxhash64({duplicates.row_content_sql(RAW_FIELDS, as_read)})"


def append_clean_rows(
    spark: SparkSession, arrivals: Arrivals, config: Config, output: str
) -> DataFrame:
    """Append to the ``rows`` table under ``output`` and return it once the stream catches up.

    Duplicates are detected before standardization, however late they arrive. The ``seen`` table
    holds one SHA-256 digest per distinct row. Both tables are partitioned by ``batch``,
    and a batch that is replayed after a restart overwrites its own partitions.
    """
    table_path = f"{output}/rows"
    ddl = build_string_ddl(RAW_FIELDS)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.released_afterwards(spark):
            deduplicated_df = _deduplicate_and_record_batch(
                batch_df, f"{output}/seen", batch_id
            )
            write_table(
                standardize(deduplicated_df, config), f"{table_path}/batch={batch_id}"
            )

    stream_df = arrivals.read(spark, RAW_ROWS_DDL)
    arrivals.drive(spark, stream_df.writeStream.foreachBatch(append_batch), output)
    if not files.exists(spark, table_path):
        return create_small_dataframe(spark, [], ddl)
    return project(spark.read.schema(ddl).parquet(table_path), *RAW_FIELDS)


def _deduplicate_and_record_batch(
    batch_df: DataFrame, folder: str, batch_id: int
) -> DataFrame:
    """Return the distinct rows not seen in earlier batches and record their digests in ``folder``.

    Only digests are counted and compared with earlier batches. A 64-bit hash then selects the
    candidate duplicates that need an exact comparison, so all other rows avoid a shuffle.
    """
    hashed_df = project(batch_df, *RAW_FIELDS, mark=_MARK)
    counts_df = aggregate(
        assign(hashed_df, digest=_ROW_DIGEST), ["mark", "digest"], copies="count(*)"
    )
    seen_digests_df = counts_df.limit(0)
    if batch_id:
        previous_paths = (
            f"{folder}/batch={previous_id}" for previous_id in range(batch_id)
        )
        history_df = batch_df.sparkSession.read.schema(counts_df.schema).parquet(
            *previous_paths
        )
        batch_digests = LookupTable(counts_df, ["digest"])
        counts_df = batch_digests.table
        seen_digests_df = scratch.materialize(batch_digests.matching(history_df))
    new_digests_df = write_table(
        counts_df.join(seen_digests_df, "digest", "anti"), f"{folder}/batch={batch_id}"
    )

    duplicate_hashes = LookupTable(
        union_all(new_digests_df.filter("copies > 1"), seen_digests_df)
        .select("mark")
        .distinct(),
        ["mark"],
    )
    candidates_df = assign(duplicate_hashes.matching(hashed_df), digest=_ROW_DIGEST)
    deduplicated_df = candidates_df.dropDuplicates(["digest"]).join(
        seen_digests_df, "digest", "anti"
    )
    return project(
        union_all(duplicate_hashes.excluding(hashed_df), deduplicated_df), *RAW_FIELDS
    )
