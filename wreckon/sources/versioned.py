"""Versioned Parquet tables that support upserts without reading or rewriting other key ranges."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wreckon.errors import InputError
from wreckon.functions.sql import aggregate, assign
from wreckon.operators.joins import LookupTable
from wreckon.sources import files
from wreckon.sources.tables import create_small_dataframe, write_table

MAX_RANGES = 2**16

_MANIFEST = "_manifest.json"
_MARKER = "_COMMITTED"
_UPDATE, _WHOLE = "update", "whole"


def build_range_bucket_sql(key: str, width: int) -> str:
    """Build SQL that buckets integer keys into ranges of ``width``; other keys map to -1."""
    return f"coalesce(try_cast({key} AS BIGINT) DIV {width}, -1)"


class VersionedTables:
    """A group of tables in ``folder`` that share ``keys`` and are committed atomically.

    Each version is a subfolder with the new rows of every table. The keys in the first of
    ``tables`` determine which rows the version replaces in all tables; omitting a replaced key from
    another table deletes it there. A version is visible only once its commit marker exists, so an
    interrupted writer exposes no partial data and can safely retry that version.

    Rows are partitioned by ``key_range``, an integer expression over the keys that is fixed by the
    first version. Reads are pruned to the ranges of the requested keys, and a range that spans
    more than ``compact_after`` versions is compacted. Superseded data written by this instance
    is deleted one commit later, which gives in-flight readers time to finish.
    There must be only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        tables: Sequence[str],
        key_range: str = "0",
        compact_after: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = tuple(keys)
        self.tables = tuple(tables)
        self.compact_after = compact_after
        self.next_version = 0
        self.notes: dict = {}
        self._key_range = f"int(pmod({key_range}, {MAX_RANGES}))"
        self._schemas: dict[str, str] = {}
        self._live: dict[int, list[str]] = {}
        self._stored: dict[str, dict[str, list[int]]] = {}
        self._own: dict[str, set[int]] = {}
        for marker in files.matching(spark, f"{folder}/*/{_MARKER}"):
            part = marker.split("/")[-2]
            self._register(part, files.read_json(spark, f"{folder}/{part}/{_MANIFEST}"))

    def read(self, table: str, key_filter: LookupTable | None = None) -> DataFrame:
        """Read the current rows of a table, optionally limited to the keys in ``key_filter``."""
        if not self.next_version:
            raise InputError(f"no table has been written to {self.folder}")
        if key_filter is None:
            return self._current(table, list(self._live))
        ranges = key_filter.table.selectExpr(self._key_range).distinct().collect()
        return self._current(
            table,
            [range_id for (range_id,) in ranges if range_id in self._live],
            key_filter,
        )

    def write(self, version: int, table: str, df: DataFrame) -> DataFrame:
        """Write one table of an uncommitted version and return the written rows."""
        if version < self.next_version:
            raise ValueError(f"version {version} of {self.folder} is already committed")
        return self._write(_format_part_name(version, _UPDATE), table, df)

    def commit(self, version: int) -> None:
        """Commit a version along with ``notes``. All its tables must already be written."""
        self._mark(_format_part_name(version, _UPDATE))
        self._release_superseded()
        self.compact(self.compact_after)

    def compact(self, max_versions: int = 1) -> None:
        """Compact each key range that spans more than ``max_versions`` versions."""
        ranges = [
            range_id
            for range_id, parts in self._live.items()
            if len(parts) > max_versions
        ]
        if ranges:
            compacted_part = _format_part_name(self.next_version - 1, _WHOLE)
            while compacted_part in self._stored:
                compacted_part += "+"
            for table in self.tables:
                self._write(compacted_part, table, self._current(table, ranges))
            self._mark(compacted_part)

    def _write(self, part: str, table: str, df: DataFrame) -> DataFrame:
        versioned_df = assign(df, _version=f"{_parse_version(part)}L")
        self._schemas[table] = versioned_df.schema.toNullable().toDDL()
        partitioned_df = assign(versioned_df, _range=self._key_range).hint(
            "rebalance", "_range"
        )
        written_df = write_table(
            partitioned_df, f"{self.folder}/{part}/{table}", partition_by=["_range"]
        )
        return written_df.drop("_version", "_range")

    def _mark(self, part: str) -> None:
        def list_ranges(table: str) -> list[int]:
            folders = files.matching(
                self.spark, f"{self.folder}/{part}/{table}/_range=*"
            )
            return [int(folder.rpartition("=")[2]) for folder in folders]

        manifest = {
            "key_range": self._key_range,
            "schemas": self._schemas,
            "ranges": {table: list_ranges(table) for table in self.tables},
            "notes": self.notes,
        }
        files.write_json(self.spark, f"{self.folder}/{part}/{_MANIFEST}", manifest)
        files.write_text(self.spark, f"{self.folder}/{part}/{_MARKER}", "")
        self._register(part, manifest)
        self._own[part] = set(manifest["ranges"][self.tables[0]])

    def _register(self, part: str, manifest: dict) -> None:
        self.next_version = _parse_version(part) + 1
        self.notes, self._key_range = manifest["notes"], manifest["key_range"]
        self._schemas, self._stored[part] = manifest["schemas"], manifest["ranges"]
        for range_id in manifest["ranges"][self.tables[0]]:
            self._live[range_id] = (
                [part] if _WHOLE in part else [*self._live.get(range_id, ()), part]
            )

    def _release_superseded(self) -> None:
        for part, ranges in list(self._own.items()):
            superseded_ranges = {
                range_id for range_id in ranges if part not in self._live[range_id]
            }
            ranges -= superseded_ranges
            if not ranges and _parse_version(part) < self.next_version - 1:
                files.delete(self.spark, f"{self.folder}/{part}/{_MARKER}")
                files.delete(self.spark, f"{self.folder}/{part}")
                del self._own[part], self._stored[part]
            else:
                for table in self.tables:
                    for path in self._paths(
                        table, ((part, range_id) for range_id in superseded_ranges)
                    ):
                        files.delete(self.spark, path)

    def _current(
        self, table: str, ranges: Sequence[int], key_filter: LookupTable | None = None
    ) -> DataFrame:
        partitions = [
            (part, range_id) for range_id in ranges for part in self._live[range_id]
        ]
        update_partitions = [
            (part, range_id) for range_id in ranges for part in self._live[range_id][1:]
        ]
        df = self._scan(table, partitions, key_filter)
        if update_partitions:
            updates_df = self._scan(self.tables[0], update_partitions, key_filter)
            latest_versions = LookupTable(
                aggregate(updates_df, self.keys, _latest="max(_version)"), self.keys
            )
            df = latest_versions.attach(df, "left").filter(
                "_latest IS NULL OR _version = _latest"
            )
        return df.drop("_version", "_latest")

    def _scan(
        self,
        table: str,
        partitions: Iterable[tuple[str, int]],
        key_filter: LookupTable | None,
    ) -> DataFrame:
        ddl = self._schemas[table]
        paths = self._paths(table, partitions)
        if not paths:
            return create_small_dataframe(self.spark, [], ddl)
        df = self.spark.read.schema(ddl).parquet(*paths)
        return key_filter.matching(df) if key_filter else df

    def _paths(self, table: str, partitions: Iterable[tuple[str, int]]) -> list[str]:
        ranges_by_part = {
            part: set(ranges[table]) for part, ranges in self._stored.items()
        }
        return [
            f"{self.folder}/{part}/{table}/_range={range_id}"
            for part, range_id in partitions
            if range_id in ranges_by_part[part]
        ]


def _parse_version(part: str) -> int:
    return int(part.split("-")[0])


def _format_part_name(version: int, kind: str) -> str:
    return f"{version:010d}-{kind}"
