"""End-to-end CLI tests on synthetic raw files: outputs, resuming and exit codes."""

import csv
import hashlib
import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.builders import base_row, raw_line, make_raw_row
from tests.support import collect_by_key, collect_rows
from wreckon.cli import OPERATIONAL_ERROR, QUALITY_FAILURE, SUCCESS, main
from wreckon.config import DEFAULT_FOLDER, Config
from wreckon.plans.merge import AccidentStore
from wreckon.plans.stages import STAGE_DEPENDENCIES, StagedRun
from wreckon.schema import BASE_COLUMNS, NO_VICTIMS, RAW_FIELDS
from wreckon.validation.rules import Limits

pytestmark = pytest.mark.usefixtures("spark")

NO_VICTIMS_OVERRIDES = {
    "classificacao_acidente": NO_VICTIMS,
    "ilesos": "1",
    "feridos_leves": "0",
    "uso_solo": "Sim",
}


def wreckon(command: str, source: Path | str, output: Path, *options: str) -> int:
    return main(
        [*command.split(), "--input", str(source), "--output", str(output), *options]
    )


def write_raw_file(path: Path, *extra_rows: dict) -> Path:
    rows = [
        make_raw_row(id=str(i), **(NO_VICTIMS_OVERRIDES if i % 2 else {}))
        for i in range(200)
    ]
    rows += [
        rows[0],
        make_raw_row(id="900"),
        make_raw_row(id="900", uf="SP"),
        *extra_rows,
    ]
    return write_raw_rows(path, rows)


def write_raw_rows(path: Path, rows: list[dict]) -> Path:
    path.write_text(
        "\r\n".join([";".join(RAW_FIELDS), *map(raw_line, rows)]), "latin-1"
    )
    return path


def write_export(path: Path, rows: list[dict], columns=BASE_COLUMNS) -> Path:
    with path.open("w", encoding="utf-8-sig", newline="") as stream:
        writer = csv.DictWriter(stream, columns, delimiter=";", extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return path


def write_modified_contract(config_dir: Path, old: str, new: str) -> Path:
    shutil.copytree(DEFAULT_FOLDER.removeprefix("file://"), config_dir)
    columns_path = config_dir / "contract_columns.jsonl"
    columns_path.write_text(columns_path.read_text("utf-8").replace(old, new), "utf-8")
    return config_dir


def read_receipts(output: Path) -> dict[str, dict]:
    return {
        path.stem: json.loads(path.read_text())
        for path in (output / "_receipts").glob("*.json")
    }


@pytest.fixture(scope="module")
def finished_run(tmp_path_factory):
    """Stop a run after cleaning, resume it, and return its paths and pre-resume receipts."""
    run_dir = tmp_path_factory.mktemp("run")
    source = write_raw_file(run_dir / "raw.csv")
    output = run_dir / "output"
    assert wreckon("run", source, output, "--stop-after", "limpeza") == SUCCESS
    receipts_at_stop = read_receipts(output)
    assert wreckon("run", source, output) == SUCCESS
    return source, output, receipts_at_stop


def test_resumed_run_skips_completed_stages(finished_run):
    _, output, receipts_at_stop = finished_run
    final_receipts = read_receipts(output)
    assert receipts_at_stop == {
        stage: final_receipts[stage] for stage in ("ingestao", "diagnostico", "limpeza")
    }
    assert {stage: receipt["figures"] for stage, receipt in final_receipts.items()} == {
        "ingestao": {"linhas": 203},
        "diagnostico": {"nulos": 0},
        "limpeza": {
            "duplicatas": 1,
            "quarentena": 2,
            "mantidas": 200,
            "ocorrencias": 200,
            "pessoas": 200,
        },
        "validacao": {"criticas": 0, "avisos": 0},
        "analise": {"grupos": 8},
        "treino": {"treino": 160, "teste": 40},
    }
    assert len(list((output / "analise" / "composition").glob("dimensao=*"))) == 7
    summary = json.loads((output / "analise" / "summary.json").read_text())
    assert summary["status_global"] == "APROVADA"


def test_rerunning_stage_invalidates_only_downstream_stages(finished_run):
    source, output, _ = finished_run
    before = read_receipts(output)
    assert wreckon("run", source, output, "--only", "validacao") == SUCCESS
    assert wreckon("run", source, output) == SUCCESS
    after = read_receipts(output)
    rerun_stages = {
        stage for stage in after if after[stage]["run"] != before[stage]["run"]
    }
    assert rerun_stages == {"validacao", "analise", "treino"}
    assert all(after[stage]["figures"] == before[stage]["figures"] for stage in after)


def test_contract_or_period_change_invalidates_dependent_stages(
    spark, config, finished_run, tmp_path
):
    def get_completed_stages(config=config, limits=Limits()):
        run = StagedRun(
            spark, str(finished_run[0]), config, str(finished_run[1]), limits
        )
        return {row["etapa"] for row in collect_rows(run.figures())}

    stricter_config = Config(
        spark, str(write_modified_contract(tmp_path / "config", "-34.0", "-30.0"))
    )
    half_year_limits = Limits(period=(date(2025, 1, 1), date(2025, 6, 30)))
    assert get_completed_stages() == set(STAGE_DEPENDENCIES)
    assert get_completed_stages(config=stricter_config) == {"ingestao", "diagnostico"}
    assert get_completed_stages(limits=half_year_limits) == {
        "ingestao",
        "diagnostico",
        "limpeza",
    }


def test_new_file_triggers_reingestion_and_skipped_files_are_reported(spark, tmp_path):
    source = tmp_path / "raw files"
    output = tmp_path / "output"
    source.mkdir()
    write_raw_rows(source / "março 01.csv", [make_raw_row()])
    assert wreckon("run", source, output, "--stop-after", "ingestao") == SUCCESS
    write_raw_rows(source / "02.csv", [make_raw_row(), make_raw_row()])
    write_raw_rows(source / "_jan.csv", [make_raw_row()])
    (source / "nothing.csv").touch()
    assert wreckon("run", source, output, "--stop-after", "ingestao") == SUCCESS
    assert read_receipts(output)["ingestao"]["figures"] == {"linhas": 3}
    rejected_files = collect_rows(
        spark.read.parquet(f"{output}/ingestao/refused_files")
    )
    assert {Path(row["arquivo"]).name: row["motivo"] for row in rejected_files} == {
        "_jan.csv": "arquivo oculto ou em subpasta",
        "nothing.csv": "arquivo vazio",
    }


def test_summaries_and_model_record_input_and_contract_provenance(config, finished_run):
    source, output, _ = finished_run
    artifact_paths = [*output.rglob("summary.json"), *output.rglob("model.json")]
    assert len(artifact_paths) == len(STAGE_DEPENDENCIES) + 1
    for provenance in (
        json.loads(path.read_text())["origem"] for path in artifact_paths
    ):
        assert provenance["entrada"]["caminho"] == str(source)
        assert (
            provenance["contrato"]["sha256"] == config.digests
            and len(config.digests) == 4
        )


def test_before_after_report_includes_all_raw_metrics(spark, finished_run):
    metrics = collect_rows(
        spark.read.parquet(f"{finished_run[1]}/validacao/before_after")
    )
    assert {row["metrica"]: row["antes"] for row in metrics} == {
        "linhas": 203,
        "ids_distintos": 201,
        "duplicatas_exatas": 1,
        "mortos_por_linha": 0,
        "mortos_por_pessoa": 0,
        "celulas_vazias": None,
    }


def test_merge_and_stream_accept_separately_ingested_batches(spark, config, tmp_path):
    def read_deaths_by_id():
        base_df = AccidentStore(spark, config, str(store_dir)).base()
        return {
            accident_id: row["qtd_mortos"]
            for accident_id, row in collect_by_key(base_df, "id").items()
        }

    january_csv = write_raw_rows(
        tmp_path / "01.csv", [make_raw_row(id=accident_id) for accident_id in "123"]
    )
    july_csv = write_raw_rows(
        tmp_path / "07.csv", [make_raw_row(id="3", feridos_leves="0", mortos="1")]
    )
    first_dir, second_dir, restarted_dir, store_dir = (
        tmp_path / name for name in ("in1", "in2", "other", "store")
    )
    assert (
        wreckon("ingest", january_csv, first_dir)
        == wreckon("ingest", july_csv, restarted_dir)
        == SUCCESS
    )
    assert wreckon("ingest", july_csv, second_dir, "--after", str(first_dir)) == SUCCESS

    assert wreckon("merge", first_dir / "rows", store_dir) == SUCCESS
    assert wreckon("merge", restarted_dir / "rows", store_dir) == OPERATIONAL_ERROR
    assert wreckon("merge", second_dir / "rows", store_dir) == SUCCESS
    assert read_deaths_by_id() == {"1": 0, "2": 0, "3": 0}
    assert (
        wreckon("merge", second_dir / "rows", store_dir, "--revisions", "--compact")
        == SUCCESS
    )
    assert read_deaths_by_id() == {"1": 0, "2": 0, "3": 1}

    assert (
        wreckon("stream profile", f"{tmp_path}/in*/rows", tmp_path / "profile")
        == SUCCESS
    )
    totals_df = spark.read.parquet(f"{tmp_path}/profile/table/0000000000-update/totals")
    row_counts = {
        (Path(row["arquivo_origem"]).name, row["linhas"])
        for row in collect_rows(totals_df)
    }
    assert row_counts == {("01.csv", 3), ("07.csv", 1)}


def test_proposed_threshold_affects_only_its_rule(spark, awkward, tmp_path):
    proposal_args = (
        "--manifests",
        f"{awkward}/draft_manifests.parquet",
        "--proposed-min-km",
        "500",
    )
    assert (
        wreckon(
            "impact", f"{awkward}/occurrence_drafts.parquet", tmp_path, *proposal_args
        )
        == SUCCESS
    )
    changed_results = collect_rows(spark.read.parquet(f"{tmp_path}/changed_results"))
    assert {row["regra"] for row in changed_results} == {"X312"}


def test_country_bounds_are_read_from_contract(spark, tmp_path):
    rows = [base_row(i) for i in range(119)] + [base_row(119, latitude="-31,00000000")]
    config_args = (
        "--config",
        str(write_modified_contract(tmp_path / "config", "-34.0", "-30.0")),
    )
    assert (
        wreckon(
            "validate",
            write_export(tmp_path / "base.csv", rows),
            tmp_path,
            *config_args,
        )
        == SUCCESS
    )
    (verdict,) = collect_rows(spark.read.parquet(f"{tmp_path}/verdicts"))
    assert verdict["ressalvas"] == ["C40-latitude", "X314"]


def test_standalone_commands_accept_pipeline_outputs(spark, finished_run, tmp_path):
    cleaned_dir = finished_run[1] / "limpeza"
    model_path = finished_run[1] / "treino" / "tree" / "model.json"
    reconciliation_args = ("--reconciliation", str(cleaned_dir / "reconciliation"))
    assert (
        wreckon(
            "export", cleaned_dir / "base", tmp_path, "--byte-order-mark", "--verify"
        )
        == SUCCESS
    )
    assert (
        wreckon(
            "validate",
            tmp_path / "text",
            tmp_path,
            *reconciliation_args,
            "--single-line",
        )
        == SUCCESS
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/verdicts"))[0]["passou"] == 177
    assert (
        wreckon("score", cleaned_dir / "base", tmp_path, "--model", str(model_path))
        == SUCCESS
    )
    scores = collect_rows(spark.read.parquet(f"{tmp_path}/scores"))
    assert len(scores) == 200 and all(
        row["classe_prevista"] == row["classe_registrada"] for row in scores
    )


def test_run_is_traceable_and_reproducible(spark, finished_run, tmp_path):
    source = finished_run[0]
    rows_path = finished_run[1] / "ingestao" / "rows"
    assert wreckon("checksums", source, tmp_path) == SUCCESS
    (checksum,) = collect_rows(spark.read.parquet(f"{tmp_path}/checksums"))
    assert checksum["sha256"] == hashlib.sha256(source.read_bytes()).hexdigest()
    assert checksum["tamanho_bytes"] == source.stat().st_size
    assert collect_rows(spark.read.parquet(f"{rows_path.parent}/checksums")) == [
        checksum
    ]

    assert wreckon("rerun", rows_path, tmp_path) == SUCCESS
    runs = collect_rows(spark.read.parquet(f"{tmp_path}/fingerprints"))
    assert [run["linhas"] for run in runs] == [200, 200]

    assert wreckon("evidence", rows_path, tmp_path, "--picks", "4") == SUCCESS
    (sample,) = collect_rows(spark.read.parquet(f"{tmp_path}/picks"))
    assert (sample["criterio"], sample["id"]) == (3, "161")


def test_failed_validation_blocks_analysis_and_training(spark, tmp_path):
    source = write_raw_file(
        tmp_path / "raw.csv", make_raw_row(id="901", tipo_pista="Tripla")
    )
    output = tmp_path / "output"
    assert wreckon("run", source, output, "--only", "limpeza") == OPERATIONAL_ERROR
    assert wreckon("run", source, output) == QUALITY_FAILURE
    assert wreckon("run", source, output, "--only", "treino") == QUALITY_FAILURE
    assert read_receipts(output)["validacao"]["figures"]["criticas"] == 1
    assert not (output / "analise").exists() and not (output / "treino").exists()
    rule_results = collect_by_key(
        spark.read.parquet(f"{output}/validacao/rules"), "regra"
    )
    assert [
        (row["id"], row["valores"])
        for row in rule_results["C50-tipo_pista"]["exemplos"]
    ] == [("901", ["Tripla"])]

    base_path = output / "limpeza" / "base"
    assert wreckon("analyze", base_path, tmp_path / "analysis") == QUALITY_FAILURE
    skip_validation_args = ("--skip-validation", "--min-group", "5")
    assert (
        wreckon("analyze", base_path, tmp_path / "analysis", *skip_validation_args)
        == SUCCESS
    )


def test_query_writes_parquet_or_csv(spark, awkward, tmp_path):
    assert wreckon("query class_distribution", awkward, tmp_path / "table") == SUCCESS
    parquet_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/table/class_distribution")
    )

    def run_query_as_csv(query_name):
        assert wreckon(f"query {query_name}", awkward, tmp_path, "--text") == SUCCESS
        (part_file,) = (tmp_path / query_name).glob("part-*")
        return list(
            csv.DictReader(part_file.read_text("utf-8").splitlines(), delimiter=";")
        )

    percentages = {
        row["classe"]: row["pct"] for row in run_query_as_csv("class_distribution")
    }
    assert percentages == {
        row["classe"]: str(row["pct"]).replace(".", ",") for row in parquet_rows
    }
    missing_columns = {
        row["arquivo"]: json.loads(row["ausentes"])
        for row in run_query_as_csv("raw_header_check")
    }
    assert (missing_columns["plain"], missing_columns["incomplete"]) == (
        [],
        ["id", "uop"],
    )


def test_exported_index_column_fails_validation_and_quality_gate(spark, tmp_path):
    rows = [base_row(i) | {"": i} for i in range(120)]
    export_path = write_export(tmp_path / "base.csv", rows, ["", *BASE_COLUMNS])
    assert wreckon("validate", export_path, tmp_path / "output") == QUALITY_FAILURE
    (verdict,) = collect_rows(spark.read.parquet(f"{tmp_path}/output/verdicts"))
    assert verdict["criticas_falhadas"] == ["E003"]
    assert (
        wreckon("analyze", export_path, tmp_path)
        == wreckon("train", export_path, tmp_path)
        == QUALITY_FAILURE
    )


def test_part_files_require_matching_headers(tmp_path):
    rows = [base_row(i) for i in range(120)]
    parts_dir = tmp_path / "parts"
    parts_dir.mkdir()
    write_export(parts_dir / "first.csv", rows[:100])
    write_export(parts_dir / "second.csv", rows[100:])
    assert wreckon("validate", parts_dir, tmp_path / "output") == SUCCESS
    write_export(parts_dir / "second.csv", rows[100:], BASE_COLUMNS[::-1])
    assert wreckon("validate", parts_dir, tmp_path / "output") == OPERATIONAL_ERROR


def test_export_row_with_extra_field_is_an_operational_error(tmp_path):
    export_path = write_export(tmp_path / "base.csv", [base_row(i) for i in range(120)])
    export_path.write_bytes(export_path.read_bytes().rstrip() + b";surplus\r\n")
    assert wreckon("validate", export_path, tmp_path / "output") == OPERATIONAL_ERROR


@pytest.mark.parametrize(
    "command",
    [
        "ingest",
        "diagnose",
        "clean",
        "export",
        "validate",
        "evidence",
        "analyze",
        "train",
        "run",
        "merge",
        "stream rows",
    ],
)
def test_missing_input_is_an_operational_error(tmp_path, command):
    assert (
        wreckon(command, tmp_path / "nowhere", tmp_path / "output") == OPERATIONAL_ERROR
    )


def test_empty_or_unreadable_input_and_a_missing_contract_are_operational_errors(
    tmp_path,
):
    (tmp_path / "empty.csv").touch()
    export_path = write_export(tmp_path / "base.csv", [base_row(1)])
    assert (
        wreckon("validate", tmp_path / "empty.csv", tmp_path / "output")
        == OPERATIONAL_ERROR
    )
    missing_contract_args = ("--config", str(tmp_path))
    assert (
        wreckon("validate", export_path, tmp_path / "output", *missing_contract_args)
        == OPERATIONAL_ERROR
    )
    assert wreckon("clean", export_path, tmp_path / "output") == OPERATIONAL_ERROR
