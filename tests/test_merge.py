"""Test that merges match a full rebuild, touch only affected accidents and recover from crashes."""

from datetime import UTC, datetime

import pytest

from tests.builders import make_dataframe, add_line_numbers, make_raw_row
from tests.support import assert_same_rows, collect_by_key, collect_rows, run_sql
from wreckon.operators.joins import BROADCAST_LIMIT_SETTING
from wreckon.plans.merge import AccidentStore
from wreckon.queries import cleaning_sql
from wreckon.session import settings
from wreckon.sources.dataset import Dataset
from wreckon.sources.versioned import VersionedTables


def collect_actions_by_id(changes_df) -> dict[str, str]:
    return {
        accident_id: row["acao"]
        for accident_id, row in collect_by_key(changes_df, "id").items()
    }


def test_out_of_order_and_replayed_batches_match_full_rebuild(
    spark, config, awkward, tmp_path
):
    raw_df = Dataset(spark, awkward).raw_rows()
    store = AccidentStore(spark, config, str(tmp_path))
    store.add_deliveries(raw_df.filter("linha_origem >= 1000"))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        store.add_deliveries(raw_df.filter("linha_origem < 1000"))
    replay_changes_df = store.add_deliveries(raw_df.filter("linha_origem < 1000"))

    assert set(collect_actions_by_id(replay_changes_df).values()) == {
        "inalterada",
        "retida",
    }
    assert (
        store.tables.next_version == 2
        and store.tables.read("raw").count() == raw_df.count()
    )
    assert_same_rows(
        collect_rows(store.base()), run_sql(cleaning_sql.CLEAN_BASE, awkward)
    )
    assert_same_rows(
        collect_rows(store.quarantine()),
        run_sql(cleaning_sql.QUARANTINED_ROWS, awkward),
    )


def test_merge_prunes_unaffected_id_range_partitions(spark, config, tmp_path):
    store = AccidentStore(spark, config, str(tmp_path))
    existing_rows = [
        make_raw_row(id=accident_id)
        for accident_id in ("5", "6", "7000001", "not a number")
    ]
    store.add_deliveries(
        make_dataframe(spark, "accident_rows", add_line_numbers(existing_rows))
    )
    # Deliberately corrupt the other partitions so that any attempt to read them fails.
    unaffected_files = [
        path for path in tmp_path.rglob("*.parquet") if path.parent.name != "_range=0"
    ]
    for path in unaffected_files:
        path.write_bytes(b"not Parquet")

    late_df = make_dataframe(
        spark,
        "accident_rows",
        add_line_numbers([make_raw_row(id="5", pesid="2")], start=100),
    )
    assert len(unaffected_files) >= 6 and collect_actions_by_id(
        store.add_deliveries(late_df)
    ) == {"5": "atualizada"}


def test_large_insert_batch_does_not_shuffle_existing_rows(
    spark, config, tmp_path, shuffled_columns
):
    store = AccidentStore(spark, config, str(tmp_path))
    store.add_deliveries(
        make_dataframe(
            spark,
            "accident_rows",
            add_line_numbers([make_raw_row(id="5"), make_raw_row()]),
        )
    )
    expected_inserts = dict.fromkeys(map(str, range(1000, 2000)), "inserida")
    incoming_rows = add_line_numbers(
        [
            make_raw_row(id=accident_id, pesid="2")
            for accident_id in ("5", *expected_inserts)
        ],
        start=100,
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "4000"}):
        changes_df = store.add_deliveries(
            make_dataframe(spark, "accident_rows", incoming_rows)
        )
    assert collect_actions_by_id(changes_df) == expected_inserts | {"5": "atualizada"}
    assert "accident" in shuffled_columns and "municipio" not in shuffled_columns


def test_revisions_move_accidents_between_base_and_quarantine(
    spark, config, tmp_path, monkeypatch
):
    def make_conflicting_rows(accident_id):
        return [
            make_raw_row(id=accident_id, uf="MG"),
            make_raw_row(id=accident_id, uf="SP"),
        ]

    def fail_commit(*_):
        raise OSError("storage went away")

    def open_store():
        return AccidentStore(spark, config, str(tmp_path))

    valid_rows = [
        make_raw_row(id=accident_id)
        for accident_id in ("untouched", "same", "worse", "broken")
    ]
    existing_rows = [
        *valid_rows,
        make_raw_row(id="worse", pesid="2"),
        *make_conflicting_rows("mended"),
        *make_conflicting_rows("stuck"),
    ]
    superseded_row = make_raw_row(
        id="worse", uf="BA", recebido_em=datetime(2025, 1, 1, tzinfo=UTC)
    )
    revised_rows = [
        *(
            make_raw_row(id=accident_id)
            for accident_id in ("same", "mended", "new", None)
        ),
        *make_conflicting_rows("broken"),
        *make_conflicting_rows("stuck"),
        make_raw_row(id=" worse ", feridos_leves="0", mortos="1"),
        superseded_row,
    ]
    revisions_df = make_dataframe(
        spark, "accident_revisions", add_line_numbers(revised_rows)
    )
    open_store().add_deliveries(
        make_dataframe(spark, "accident_rows", add_line_numbers(existing_rows))
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(VersionedTables, "commit", fail_commit)
        open_store().apply_revisions(revisions_df)
    assert collect_by_key(open_store().base(), "id").keys() == {
        "untouched",
        "same",
        "worse",
        "broken",
    }

    assert collect_actions_by_id(open_store().apply_revisions(revisions_df)) == {
        "same": "inalterada",
        "worse": "atualizada",
        "new": "inserida",
        "mended": "liberada",
        "broken": "removida",
        "stuck": "retida",
    }
    base_by_id = collect_by_key(open_store().base(), "id")
    assert base_by_id.keys() == {"untouched", "same", "worse", "new", "mended"}
    assert (base_by_id["worse"]["qtd_pessoas"], base_by_id["worse"]["qtd_mortos"]) == (
        1,
        1,
    )
    quarantined_ids = sorted(
        row["id"] for row in collect_rows(open_store().quarantine())
    )
    assert quarantined_ids == ["broken"] * 2 + ["stuck"] * 2
    rewritten_df = spark.read.parquet(f"{tmp_path}/0000000001-update/base")
    assert "untouched" not in collect_by_key(rewritten_df, "id")
