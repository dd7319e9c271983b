"""Access to the input and configuration tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from wreckon.config import Config
from wreckon.sources import scratch
from wreckon.sources.tables import read_table


class Dataset:
    """Reader for the tables in ``folder``, each a Parquet file or directory named ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.config = Config(spark, self.folder)

    def path(self, table: str) -> str:
        """Return the Parquet path of ``table``."""
        return f"{self.folder}/{table}.parquet"

    def output(self, label: str) -> str:
        """Return a new path in the cluster's shared scratch storage for a job's output."""
        return scratch.new_scratch_path(self.spark, label)

    def file_lines(self) -> DataFrame:
        """Read the unparsed raw files, one row per line."""
        return self._read("accident_file_lines")

    def raw_rows(self) -> DataFrame:
        """Read the raw rows, one per person, cause and event type."""
        return self._read("accident_rows")

    def revisions(self) -> DataFrame:
        """Read the raw rows of accidents that were reissued in full."""
        return self._read("accident_revisions")

    def base(self) -> DataFrame:
        """Read the published, cleaned base table as unparsed strings, one row per accident."""
        return self._read("occurrences")

    def drafts(self) -> DataFrame:
        """Read the rows of exports pending validation."""
        return self._read("occurrence_drafts")

    def manifests(self) -> DataFrame:
        """Read the metadata declared by the sender of each export."""
        return self._read("draft_manifests")

    def _read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table))
