"""Tests for file I/O, delimited text, versioned tables and config. Edge-case cells are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from tests.builders import base_row, make_dataframe, raw_line, make_raw_row
from tests.support import collect_by_key, collect_rows
from wreckon.config import Config
from wreckon.errors import InputError
from wreckon.operators.joins import LookupTable
from wreckon.plans import export, ingest
from wreckon.queries import cleaning
from wreckon.schema import BASE_COLUMNS, RAW_FIELDS
from wreckon.session import run_concurrently, settings
from wreckon.sources import delimited, files, raw_files, scratch
from wreckon.sources.tables import read_table, create_small_dataframe
from wreckon.sources.versioned import VersionedTables

EDGE_CASE_CELLS = (
    "NA",
    " ",
    " padded\t",
    'say "hi"',
    '"',
    "a;b",
    "two\nlines",
    "cr\rlf\r\n",
    "\\",
    '\\"',
    "#",
    "ação",
    "",
    None,
)


def list_part_files(directory: Path) -> list[Path]:
    return sorted(directory.glob("part-*"))


@pytest.mark.parametrize("numbered", [False, True], ids=["plain", "numbered"])
def test_export_is_sorted_by_id_and_preserves_all_values(
    spark, config, tmp_path, numbered
):
    rows = [
        base_row(
            n,
            uop=EDGE_CASE_CELLS[n % len(EDGE_CASE_CELLS)],
            entradas_ausentes=EDGE_CASE_CELLS[n % 11],
        )
        for n in range(200)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        base_df = make_dataframe(spark, "occurrences", rows[::-1])
        lines_by_id = collect_by_key(
            export.run(base_df, config, str(tmp_path), numbered=numbered), "id"
        )
    if numbered:
        assert [lines_by_id[row["id"]]["posicao"] for row in rows] == list(
            range(1, 201)
        )

    part_files = list_part_files(tmp_path / "text")
    header = ";".join(BASE_COLUMNS) + "\n"
    part_contents = [part.read_bytes().decode("utf-8") for part in part_files]
    assert len(part_files) > 1 and all(
        text.startswith(header) for text in part_contents
    )
    csv_body = "".join(text.removeprefix(header) for text in part_contents)
    assert csv_body == "".join(lines_by_id[row["id"]]["texto"] + "\n" for row in rows)

    expected = [[row[name] or "" for name in BASE_COLUMNS] for row in rows]
    assert (
        list(csv.reader(csv_body.splitlines(keepends=True), delimiter=";")) == expected
    )
    reloaded_by_id = collect_by_key(
        delimited.read_cells(spark, str(tmp_path / "text")), "id"
    )
    assert [
        [reloaded_by_id[row["id"]][name] or "" for name in BASE_COLUMNS] for row in rows
    ] == expected

    schema = json.loads((tmp_path / "schema.json").read_text("utf-8"))
    assert schema["leitura"]["sep"] == ";" and list(schema["colunas"]) == list(
        BASE_COLUMNS
    )
    assert schema["colunas"]["km"] == {
        "tipo": "decimal",
        "papel": "contexto",
        "nulo_permitido": True,
    }


def test_round_trip_is_lossless_and_detects_changed_values(
    spark, config, awkward, tmp_path
):
    assert collect_rows(cleaning.export_round_trip(spark, awkward)) == [
        {
            "escritas": 1500,
            "relidas": 1500,
            "perdidas": 0,
            "estranhas": 0,
            "igual": True,
        }
    ]
    rows = [base_row(index, uop=cell) for index, cell in enumerate(EDGE_CASE_CELLS)]
    export.run(make_dataframe(spark, "occurrences", rows), config, str(tmp_path))
    modified_df = make_dataframe(
        spark, "occurrences", [rows[0] | {"uop": None}, *rows[1:], rows[1]]
    )
    assert collect_rows(
        export.check_round_trip(modified_df, config, str(tmp_path))
    ) == [
        {"escritas": 15, "relidas": 14, "perdidas": 2, "estranhas": 1, "igual": False}
    ]


def test_empty_export_writes_header(spark, config, tmp_path):
    export.run(
        make_dataframe(spark, "occurrences", []),
        config,
        str(tmp_path),
        byte_order_mark=True,
    )
    output_bytes = b"".join(
        part.read_bytes() for part in list_part_files(tmp_path / "text")
    )
    assert output_bytes == (";".join(BASE_COLUMNS) + "\n").encode("utf-8-sig")
    reloaded_df = delimited.read_cells(spark, str(tmp_path / "text"))
    assert reloaded_df.columns == list(BASE_COLUMNS) and reloaded_df.isEmpty()


def test_export_fails_on_missing_contract_column(spark, config, tmp_path):
    with pytest.raises(InputError, match="tipo_pista"):
        export.run(
            make_dataframe(spark, "occurrences", [base_row(1)]).drop("tipo_pista"),
            config,
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} ação {n}".encode("latin-1") for n in range(line_count)]
        for name, line_count in (("a", 40), ("b", 900))
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_bytes(b"\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows_by_line = collect_by_key(
            raw_files.read_lines(spark, str(tmp_path)), "linha_origem"
        )
    assert [rows_by_line[line]["conteudo"] for line in range(1, 941)] == lines_by_file[
        "a"
    ] + lines_by_file["b"]


def test_ingestion_loads_valid_rows_and_reports_rejected_files_and_lines(
    spark, config, tmp_path
):
    header = ";".join(RAW_FIELDS)
    valid_line = raw_line(make_raw_row(marca='a;"b"', km="NA"))
    lines_by_file = {
        "good.csv": [
            header.replace("classificacao", "classificação"),
            valid_line,
            "",
            valid_line[:-1],
            valid_line + ";",
        ],
        "colliding.csv": [header + ";condicao_meteorologica", valid_line],
        "short.csv": [header.removesuffix(";uop"), valid_line],
        "torn.csv": ['"id', valid_line],
    }
    (tmp_path / "in").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "in" / name).write_text("\n".join(lines), "latin-1")

    (row,) = collect_rows(
        ingest.run(
            raw_files.read_lines(spark, f"{tmp_path}/in"), config, f"{tmp_path}/out"
        )
    )
    assert (row["marca"], row["km"], row["dia_semana"]) == ('a;"b"', None, "sábado")

    def read_output(table, column):
        rows = collect_rows(read_table(spark, f"{tmp_path}/out/{table}"))
        return sorted((Path(row["arquivo"]).name, row[column]) for row in rows)

    assert ("good.csv", ["classificação_acidente"]) in read_output(
        "headers", "renomeadas"
    )
    assert read_output("refused_files", "motivo") == [
        ("colliding.csv", "colunas repetidas"),
        ("short.csv", "colunas ausentes"),
        ("torn.csv", "cabecalho malformado"),
    ]
    assert read_output("rejected_lines", "motivo") == [
        ("good.csv", "linha malformada"),
        ("good.csv", "numero de campos diferente do cabecalho"),
    ]


def test_upserts_and_deletes_by_key_survive_compaction(spark, tmp_path):
    def open_store():
        return VersionedTables(
            spark, str(tmp_path), ["key"], ["keys", "items"], compact_after=2
        )

    def write_version(store, updates):
        version = store.next_version
        ddl = "key STRING, item INT"
        items = (
            {"key": key, "item": item}
            for key, values in updates.items()
            for item in values
        )
        store.write(
            version,
            "keys",
            create_small_dataframe(spark, ({"key": key} for key in updates), ddl),
        )
        store.write(version, "items", create_small_dataframe(spark, items, ddl))
        return version

    def read_items(store, key_filter=None):
        return {
            (row["key"], row["item"])
            for row in collect_rows(store.read("items", key_filter))
        }

    expected = {}
    for updates in (
        {"a": [1, 2], "b": [3], None: [4]},
        {"a": [5]},
        {"b": [], None: [6]},
        {"b": [7]},
    ):
        store = open_store()
        write_version(store, {"a": [99]})
        store = open_store()
        store.commit(write_version(store, updates))
        expected |= updates
        assert read_items(open_store()) == {
            (key, item) for key in expected for item in expected[key]
        }
        selected_keys = LookupTable(
            create_small_dataframe(spark, [{"key": "b"}, {"key": None}], "key STRING"),
            ["key"],
        )
        assert read_items(open_store(), selected_keys) == {
            pair for pair in read_items(open_store()) if pair[0] != "a"
        }
    assert (tmp_path / "0000000002-whole").exists()
    with pytest.raises(ValueError, match="already committed"):
        open_store().write(0, "keys", spark.range(1))


def test_long_lived_writer_compacts_hot_partitions_and_deletes_only_its_own_files(
    spark, tmp_path
):
    def open_store():
        return VersionedTables(
            spark, str(tmp_path), ["key"], ["items"], "key DIV 10", compact_after=2
        )

    def upsert(store, *keys):
        rows = ({"key": key, "item": store.next_version} for key in keys)
        store.write(
            store.next_version,
            "items",
            create_small_dataframe(spark, rows, "key INT, item INT"),
        )
        store.commit(store.next_version)

    upsert(open_store(), 1, 11)
    store = open_store()
    for keys in ([1, 21], [2], [1], [], [1], [1]):
        upsert(store, *keys)
    assert {
        (row["key"], row["item"]) for row in collect_rows(open_store().read("items"))
    } == {(1, 6), (2, 2), (11, 0), (21, 1)}
    assert {
        (path.parts[-3][9:], path.name) for path in tmp_path.glob("*/items/_range=*")
    } == {
        ("0-update", "_range=0"),
        ("0-update", "_range=1"),
        ("1-update", "_range=2"),
        ("5-whole", "_range=0"),
        ("6-update", "_range=0"),
    }


def test_scratch_context_cleans_up_its_files_from_any_thread(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.released_afterwards(spark):
        (scratch_files,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3)).inputFiles()
        )
    assert (
        scratch_files
        and not any(files.exists(spark, path) for path in scratch_files)
        and existing_df.count() == 3
    )


def test_scratch_files_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_default_config_matches_supplied_tables(spark, config, supplied):
    supplied_config = Config(spark, supplied)
    for attribute in (
        "dictionary",
        "category_maps",
        "columns",
        "rules",
        "model_inputs",
    ):
        assert getattr(config, attribute) == getattr(supplied_config, attribute)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "not found"),
        ("{broken", "unreadable"),
        ('{"coluna": "id"}', "without posicao"),
        (
            '{"coluna": "qtd_mortos", "posicao": 1, "tipo": "inteiro", "ordem_entrada": 1,'
            ' "papel": "desfecho_agregado", "nulo_permitido": false, "severidade": "critico"}',
            "leak: qtd_mortos",
        ),
    ],
)
def test_invalid_contract_is_rejected(spark, tmp_path, content, complaint):
    if content:
        (tmp_path / "contract_columns.jsonl").write_text(content)
    with pytest.raises(InputError, match=complaint):
        assert Config(spark, str(tmp_path)).model_inputs
