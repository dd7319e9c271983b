"""Read file streams, run streaming queries, and upsert streaming aggregates into tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wreckon.session import settings
from wreckon.sources import files, scratch
from wreckon.sources.versioned import VersionedTables

# State grows with the data, so use RocksDB and upload only the changelog for each batch.
# Tracking the state row count for progress reports would cost an extra lookup on every write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Arrivals:
    """A streaming file source with its input path, micro-batch limits and trigger interval.

    Batches are limited by bytes unless ``files_per_batch`` is set. Without an ``interval`` such
    as ``"1 minute"``, a job processes all available files and then returns.
    """

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 * 1024**3
    interval: str | None = None

    def read(self, spark: SparkSession, ddl: str) -> DataFrame:
        """Read the input files as a streaming DataFrame with the given schema."""
        path = files.require_path(spark, self.path)
        if files.is_file(spark, path):
            # The file source requires a folder or glob, so convert a single file path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = spark.readStream.schema(ddl).option("maxFileAge", "36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
                path
            )
        return reader.option("maxBytesPerTrigger", self.bytes_per_batch).parquet(path)

    def drive(self, spark: SparkSession, writer: DataStreamWriter, output: str) -> None:
        """Run a streaming query until it catches up or, with an interval, until it is stopped."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{output}/checkpoint"
        )
        with settings(spark, _STATE_STORE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def upsert_aggregates(
    totals_df: DataFrame,
    keys: Sequence[str],
    key_range: str,
    source: Arrivals,
    output: str,
) -> DataFrame:
    """Upsert a streaming aggregate into a table and return the table once the stream catches up.

    Each micro-batch writes only the updated groups, using its batch id as the table version.
    The table is partitioned and compacted by ``key_range``.
    """
    spark = totals_df.sparkSession
    store = VersionedTables(spark, f"{output}/table", keys, ["totals"], key_range)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < store.next_version:
            # Committed before a restart, but the batch must still run to advance the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            store.write(batch_id, "totals", batch_df)
            with scratch.released_afterwards(spark):
                store.commit(batch_id)

    source.drive(
        spark,
        totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
    )
    return (
        store.read("totals")
        if store.next_version
        else spark.createDataFrame([], totals_df.schema)
    )
