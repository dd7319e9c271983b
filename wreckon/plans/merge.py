"""Incrementally merge late-arriving batches and revisions into the accident base table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wreckon.accidents import cleaning
from wreckon.accidents.standardization import with_accident_id
from wreckon.config import Config
from wreckon.errors import InputError
from wreckon.functions.sql import aggregate, assign, case, project, quoted
from wreckon.operators import duplicates
from wreckon.operators.joins import LookupTable, union_all
from wreckon.schema import CLASS_COLUMN, RAW_FIELDS
from wreckon.session import run_concurrently
from wreckon.sources import scratch
from wreckon.sources.tables import require_columns
from wreckon.sources.versioned import VersionedTables, build_range_bucket_sql

# Ids are sequential, so a batch spans few range buckets. Each bucket holds a few GB of raw text.
ACCIDENT_RANGES = build_range_bucket_sql("accident", 1_000_000)

_MERGE_KEY = ["accident"]
_TABLES = ("changes", "raw", "base", "quarantine")
_REPORTED_STRUCT = f"struct({CLASS_COLUMN}, qtd_pessoas, qtd_feridos, qtd_mortos)"


class AccidentStore:
    """Versioned base, quarantine and raw tables, upserted together by accident id.

    A merge reads only the affected id ranges, writes only the affected accidents, and commits
    atomically. The base table therefore always matches a full rebuild, no id is ever in both the
    base and quarantine tables, and an interrupted merge is safe to retry.

    Merges return one row per affected ``id`` with its ``acao`` and the structs ``antes`` and
    ``depois``, which are null where the accident is not in the base table.
    """

    def __init__(self, spark: SparkSession, config: Config, folder: str):
        self.spark = spark
        self.config = config
        self.tables = VersionedTables(
            spark, folder, _MERGE_KEY, _TABLES, ACCIDENT_RANGES
        )

    def base(self) -> DataFrame:
        """Return the current cleaned base table."""
        return self.tables.read("base").drop("accident")

    def quarantine(self) -> DataFrame:
        """Return the currently quarantined rows."""
        return self.tables.read("quarantine").drop("accident")

    def add_deliveries(self, rows: DataFrame) -> DataFrame:
        """Append raw rows and reprocess their accidents; the first call does the initial load.

        ``linha_origem`` orders rows across all batches, so reusing a line number with different
        content raises :class:`InputError`. Rows that are already stored are skipped.
        """
        incoming = self._keyed(rows)
        if self.tables.next_version == 0:
            return self._replace(incoming, known=None)
        known, new_rows = run_concurrently(
            self.spark,
            lambda: self._known(
                LookupTable(incoming.select(_MERGE_KEY).distinct(), _MERGE_KEY)
            ),
            lambda: self._not_yet_stored(incoming),
        )
        if new_rows.isEmpty():
            ids = project(known.table, id="accident")
            base = self.tables.read("base", known)
            return self._changes(ids, base, known).filter("id IS NOT NULL")
        return self._replace(union_all(new_rows, self.tables.read("raw", known)), known)

    def apply_revisions(self, revisions: DataFrame) -> DataFrame:
        """Replace all raw rows of each revised accident with its most recently received version."""
        require_columns(revisions, ["recebido_em"], "the table of revisions")
        versions = self._keyed(revisions, "recebido_em").filter("accident IS NOT NULL")
        if not versions.filter("recebido_em IS NULL").isEmpty():
            raise InputError("revisions without recebido_em cannot be put in order")
        affected_ids = LookupTable(
            aggregate(versions, _MERGE_KEY, latest="max(recebido_em)"), _MERGE_KEY
        )
        latest = affected_ids.attach(versions).filter("recebido_em = latest")
        current_rows = latest.drop("recebido_em", "latest")
        return self._replace(
            current_rows,
            self._known(affected_ids) if self.tables.next_version else None,
        )

    def _keyed(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        require_columns(rows, ("linha_origem", *RAW_FIELDS), "the raw input")
        return with_accident_id(
            project(rows, "linha_origem", *RAW_FIELDS, *extra_columns), self.config
        )

    def _known(self, affected_ids: LookupTable) -> LookupTable:
        """Return the ``affected_ids`` that already exist in the store, comparing keys only.

        Only these have existing rows, so new accidents in a large batch never force a shuffle of
        the stored rows.
        """
        return LookupTable(
            self.tables.read("changes", affected_ids).select(_MERGE_KEY), _MERGE_KEY
        )

    def _not_yet_stored(self, incoming: DataFrame) -> DataFrame:
        """Drop already stored rows; skip the check if all line numbers exceed the high-water mark."""
        first_line, last_line = incoming.selectExpr(
            "min(linha_origem)", "max(linha_origem)"
        ).first()
        if first_line is None or first_line > self.tables.notes.get(
            "last_line", first_line - 1
        ):
            return incoming
        hash_sql = duplicates.row_hash_sql(RAW_FIELDS)
        stored = self.tables.read("raw").filter(
            f"linha_origem BETWEEN {first_line}L AND {last_line}L"
        )
        stored = aggregate(stored, ["linha_origem"], stored=f"collect_set({hash_sql})")
        joined = LookupTable(stored, ["linha_origem"]).attach(incoming, "left")
        if conflict := joined.filter(f"NOT array_contains(stored, {hash_sql})").first():
            raise InputError(
                f"line {conflict.linha_origem} is already stored with other content;"
                " ingest a later delivery with --after, so that the numbering goes on"
            )
        return joined.filter("stored IS NULL").drop("stored")

    def _replace(self, rows: DataFrame, known: LookupTable | None) -> DataFrame:
        """Overwrite the raw rows of the accidents in ``rows``; ``known`` is None on initial load."""
        version = self.tables.next_version
        write_raw = partial(self.tables.write, version, "raw", rows)
        if known:
            changes = self._clean(version, raw := write_raw(), known)
        else:
            raw, changes = run_concurrently(
                self.spark, write_raw, partial(self._clean, version, rows)
            )
        (last_line,) = raw.selectExpr("coalesce(max(linha_origem), 0)").first()
        self.tables.notes["last_line"] = max(
            last_line, self.tables.notes.get("last_line", last_line)
        )
        self.tables.commit(version)
        return changes.filter("id IS NOT NULL").drop("accident")

    def _clean(
        self, version: int, raw: DataFrame, known: LookupTable | None = None
    ) -> DataFrame:
        """Write the base, quarantine and changes tables derived from ``raw``; return the changes."""
        summary = scratch.materialize(cleaning.summarize(raw, self.config))

        def write(table: str, df: DataFrame) -> DataFrame:
            return self.tables.write(version, table, assign(df, accident="id"))

        def write_base_and_changes() -> DataFrame:
            base = write("base", cleaning.build_base(summary, self.config))
            return write("changes", self._changes(summary, base, known))

        def write_quarantine() -> None:
            write(
                "quarantine",
                cleaning.quarantine(
                    raw, self.config, cleaning.get_quarantined_ids(summary)
                ),
            )

        changes, _ = run_concurrently(
            self.spark, write_base_and_changes, write_quarantine
        )
        return changes

    def _changes(
        self, summary: DataFrame, base: DataFrame, known: LookupTable | None
    ) -> DataFrame:
        def read_previous(table: str) -> DataFrame:
            return self.tables.read(table, known) if known else base.limit(0)

        row_struct = f"struct({', '.join(quoted(column.name) for column in self.config.columns)})"
        joined = project(summary, "id")
        for right in (
            project(base, "id", depois=_REPORTED_STRUCT),
            project(
                known.matching(base) if known else base.limit(0), "id", new=row_struct
            ),
            project(
                read_previous("base"), "id", antes=_REPORTED_STRUCT, old=row_struct
            ),
            project(read_previous("quarantine"), "id", held="TRUE").distinct(),
        ):
            joined = joined.join(right.hint("merge"), "id", "left")
        action = case(
            {
                "depois IS NULL": "IF(old IS NULL, 'retida', 'removida')",
                "old IS NULL": "IF(held, 'liberada', 'inserida')",
                "old <=> new": "'inalterada'",
            },
            otherwise="'atualizada'",
        )
        return project(joined, "id", acao=action, antes="antes", depois="depois")


def add_unchanged_accidents(changes: DataFrame, old_base: DataFrame) -> DataFrame:
    """Return ``changes`` plus a row for each accident in ``old_base`` unaffected by the merge."""
    unchanged = project(
        old_base,
        "id",
        acao="'inalterada'",
        antes=_REPORTED_STRUCT,
        depois=_REPORTED_STRUCT,
    )
    return union_all(changes, unchanged.join(changes, "id", "anti"))
