"""Test that streams converge to the batch result regardless of batching, arrival order or crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_arrow_table, add_line_numbers, make_raw_row
from tests.support import assert_same_rows, collect_rows, run_sql
from wreckon.queries import operations_sql, shared_sql
from wreckon.queries.validation import LIMITS
from wreckon.sources.versioned import VersionedTables
from wreckon.streaming import accidents, monitors, rows
from wreckon.streaming.runner import Arrivals
from wreckon.validation.rules import Rulebook


def daily_severity(spark, arrivals, _, output):
    return monitors.daily_severity(spark, arrivals, output)


def rule_violations(spark, arrivals, config, output):
    return monitors.rule_violations(spark, arrivals, Rulebook(config, LIMITS), output)


STREAMS = {
    rows.append_clean_rows: (
        "accident_rows",
        operations_sql.DISTINCT_STANDARDIZED_ROWS,
    ),
    accidents.upsert_accidents: ("accident_rows", operations_sql.CURRENT_ACCIDENTS),
    monitors.profile_deliveries: ("accident_rows", operations_sql.DELIVERY_PROFILE),
    daily_severity: ("occurrences", operations_sql.DAILY_SEVERITY),
    rule_violations: ("occurrence_drafts", operations_sql.VIOLATIONS_PER_EXPORT),
}


def write_input_splits(
    data_dir: str, table_name: str, input_dir: Path, split_ids: list[int]
) -> None:
    """Split a table (stored in random order) in three and write the given splits to ``input_dir``."""
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    input_dir.mkdir(exist_ok=True)
    for split_id in split_ids:
        pq.write_table(
            source_table.take(list(range(split_id, len(source_table), 3))),
            input_dir / f"{split_id}.parquet",
        )


def simulate_crash_after_first_batch(output: Path) -> None:
    """Delete the first batch's checkpoint commit to simulate a crash just after its sink write."""
    for name in ("0", ".0.crc"):
        (output / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_batch_replay_after_crash_does_not_lose_or_duplicate_rows(
    spark, config, awkward, tmp_path, stream
):
    table_name, reference_sql = STREAMS[stream]
    input_dir = tmp_path / "inbox"
    output = tmp_path / "output"
    arrivals = Arrivals(str(input_dir), files_per_batch=1)

    write_input_splits(awkward, table_name, input_dir, [2])
    assert not stream(spark, arrivals, config, str(output)).isEmpty()
    simulate_crash_after_first_batch(output)
    write_input_splits(awkward, table_name, input_dir, [0, 1])
    assert_same_rows(
        collect_rows(stream(spark, arrivals, config, str(output))),
        run_sql(reference_sql, awkward),
    )

    if stream is accidents.upsert_accidents:
        ctes = shared_sql.build_cleaning_ctes()
        null_id_sql = f"WITH {ctes} SELECT linha_origem FROM standard WHERE id IS NULL"
        null_id_df = spark.read.parquet(f"{output}/without_id").select("linha_origem")
        assert_same_rows(collect_rows(null_id_df), run_sql(null_id_sql, awkward))


def write_accident_file(path: Path, ids: list[str]) -> None:
    """Write a Parquet input file with one raw row for each entry in ``ids``."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(
            "accident_rows",
            add_line_numbers([make_raw_row(id=accident_id) for accident_id in ids]),
        ),
        path,
    )


def test_unique_rows_are_written_without_shuffle(spark, config, tmp_path):
    unique_ids = [str(index) for index in range(200)]
    write_accident_file(
        tmp_path / "inbox" / "0.parquet", ["twice", *unique_ids, "twice"]
    )
    rows.append_clean_rows(
        spark, Arrivals(f"{tmp_path}/inbox"), config, f"{tmp_path}/output"
    )
    part_files = (tmp_path / "output" / "rows").rglob("*.parquet")
    ids_per_file = [pq.read_table(part)["id"].to_pylist() for part in part_files]
    assert sorted(filter(None, ids_per_file)) == [unique_ids, ["twice"]]


def test_deduplication_keeps_distinct_rows_on_hash_collision(
    spark, config, tmp_path, monkeypatch
):
    monkeypatch.setattr(rows, "_MARK", "bigint(length(id))")
    write_accident_file(tmp_path / "inbox" / "0.parquet", ["1", "1", "2", "30"])
    write_accident_file(tmp_path / "inbox" / "1.parquet", ["2", "3", "40"])
    arrivals = Arrivals(f"{tmp_path}/inbox", files_per_batch=1)
    result_df = rows.append_clean_rows(spark, arrivals, config, f"{tmp_path}/output")
    assert sorted(row["id"] for row in collect_rows(result_df)) == [
        "1",
        "2",
        "3",
        "30",
        "40",
    ]


def test_uncommitted_batch_is_not_visible_and_is_replayed(
    spark, awkward, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    arrivals = Arrivals(str(input_dir))
    write_input_splits(awkward, "occurrences", input_dir, [0])
    committed_rows = collect_rows(monitors.daily_severity(spark, arrivals, output))

    def fail_commit(*_):
        raise OSError("storage went away")

    write_input_splits(awkward, "occurrences", input_dir, [1, 2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTables, "commit", fail_commit)
        monitors.daily_severity(spark, arrivals, output)
    store = VersionedTables(spark, f"{output}/table", ["dia", "uf"], ["totals"])
    assert_same_rows(collect_rows(store.read("totals")), committed_rows)

    recovered_rows = collect_rows(monitors.daily_severity(spark, arrivals, output))
    assert_same_rows(recovered_rows, run_sql(operations_sql.DAILY_SEVERITY, awkward))


def test_accident_stream_cleans_up_batch_scratch_files(
    spark, config, awkward, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("wreckon-*/*"))
    write_input_splits(awkward, "accident_rows", tmp_path / "inbox", [0, 1, 2])
    arrivals = Arrivals(f"{tmp_path}/inbox", files_per_batch=1)
    result_df = accidents.upsert_accidents(
        spark, arrivals, config, f"{tmp_path}/output"
    )
    referenced_dirs = {Path(path).parent.name for path in result_df.inputFiles()}
    assert {
        directory.name
        for directory in set(checkpoint_dir.glob("wreckon-*/*")) - existing_dirs
    } <= referenced_dirs


def test_profile_fails_on_missing_source_file_column(spark, config, awkward, tmp_path):
    table_without_source = pq.read_table(
        f"{awkward}/accident_rows.parquet"
    ).drop_columns("arquivo_origem")
    pq.write_table(table_without_source, tmp_path / "rows.parquet")
    with pytest.raises(StreamingQueryException, match="arquivo_origem"):
        monitors.profile_deliveries(
            spark, Arrivals(f"{tmp_path}/rows.parquet"), config, f"{tmp_path}/out"
        )


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_empty_input_dir_returns_no_rows(spark, config, tmp_path, stream):
    (tmp_path / "inbox").mkdir()
    assert stream(
        spark, Arrivals(f"{tmp_path}/inbox"), config, f"{tmp_path}/output"
    ).isEmpty()
