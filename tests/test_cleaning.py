"""Test cleaning rules and job outputs on synthetic accident records."""

import json

import pyarrow.parquet as pq
import pytest

from tests.builders import make_dataframe, add_line_numbers, make_raw_row
from tests.support import assert_same_rows, collect_by_key, collect_rows, run_sql
from wreckon.accidents import cleaning, diagnosis, evidence, standardization
from wreckon.plans import clean, diagnose
from wreckon.plans import evidence as evidence_job
from wreckon.queries import cleaning_sql, diagnosis_sql
from wreckon.schema import FATAL
from wreckon.sources.dataset import Dataset
from wreckon.sources.tables import read_table


def raw(spark, *rows):
    return make_dataframe(spark, "accident_rows", add_line_numbers(list(rows))[::-1])


WORKED_EXAMPLES = [
    (
        {"uf": "mg", "fase_dia": "Pleno dia", "uso_solo": "Sim"},
        {
            "dia_semana": "Sábado",
            "uf": "MG",
            "fase_dia": "Pleno Dia",
            "uso_solo": "Urbano",
        }
        | {
            "faixa_horaria": "Noite",
            "fim_de_semana": "Sim",
            "dia_semana_divergente": "Não",
        },
    ),
    (
        {"tracado_via": "reta;;Reta; Declive ", "horario": "07:15:00"},
        {"tracado_via": "Declive;Reta", "uso_solo": "Rural", "faixa_horaria": "Manhã"},
    ),
    (
        {"condicao_metereologica": "Ignorado", "sentido_via": "Não Informado"},
        {"condicao_metereologica": None, "sentido_via": None, "elegivel_modelo": "Sim"}
        | {"entradas_ausentes": "condicao_metereologica"},
    ),
    (
        {"dia_semana": " segunda-feira ", "condicao_metereologica": "  Nublado "},
        {"dia_semana": "Segunda-feira", "dia_semana_calculado": "Sábado"}
        | {"dia_semana_divergente": "Sim", "condicao_metereologica": "Nublado"},
    ),
    (
        {"classificacao_acidente": ""},
        {
            "classificacao_acidente": None,
            "alvo_ausente": "Sim",
            "elegivel_modelo": "Não",
        },
    ),
    (
        {"data_inversa": "2025-02-30", "horario": "24:00:00"},
        {"data_inversa": None, "horario": None, "fim_de_semana": "Não"}
        | {"entradas_ausentes": "faixa_horaria; mes"},
    ),
    (
        {"br": "116,0", "km": "0,25", "latitude": "-0,000000004", "longitude": "abc"},
        {"br": 116, "km": "0,3", "latitude": "0,00000000", "longitude": None},
    ),
    (
        {"pesid": "NA", "id_veiculo": "NA", "causa_principal": "Não"},
        {
            "qtd_pessoas": 0,
            "qtd_feridos": 0,
            "qtd_veiculos": 0,
            "causa_principal_acidente": None,
        },
    ),
]


def test_cleaning_matches_worked_examples(spark, config):
    rows = (
        make_raw_row(id=str(index), **overrides)
        for index, (overrides, _) in enumerate(WORKED_EXAMPLES)
    )
    cleaned_by_id = collect_by_key(cleaning.clean(raw(spark, *rows), config), "id")
    for index, (_, expected) in enumerate(WORKED_EXAMPLES):
        assert {name: cleaned_by_id[str(index)][name] for name in expected} == expected


def test_fatality_duplicated_across_rows_is_counted_once(spark, config):
    fatality_fields = {
        "feridos_leves": "0",
        "mortos": "1",
        "classificacao_acidente": FATAL,
    }
    raw_df = raw(
        spark,
        *(
            make_raw_row(
                causa_acidente=cause,
                causa_principal="Sim" if cause == "c" else "Não",
                ordem_tipo_acidente=order,
                tipo_acidente=f"evento {order}",
                **fatality_fields,
            )
            for cause in "abcd"
            for order in "21"
        ),
    )
    (accident,) = collect_rows(cleaning.clean(raw_df, config))
    count_columns = (
        "qtd_pessoas",
        "qtd_mortos",
        "qtd_causas_distintas",
        "qtd_tipos_distintos",
    )
    assert [accident[name] for name in count_columns] == [1, 1, 4, 2]
    assert accident["causa_principal_acidente"] == "c"
    assert accident["tipo_acidente_principal"] == "evento 1"
    assert (
        collect_rows(diagnosis.find_most_overcounted_accident(raw_df))[0]["ganho"] == 7
    )


def test_audit_records_each_successive_change_to_a_value(spark, config):
    row = make_raw_row(dia_semana="Sábado", uso_solo=" sim", idade="130\t", sexo="NA")
    audit = collect_by_key(
        standardization.audit(raw(spark, row), config), "coluna", "regra"
    )
    assert {
        key: (row["valor_anterior"], row["valor_posterior"])
        for key, row in audit.items()
    } == {
        ("uso_solo", "limpeza_texto"): (" sim", "sim"),
        ("uso_solo", "mapa_uso_solo_dicionario"): ("sim", "Urbano"),
        ("idade", "limpeza_texto"): ("130\t", "130"),
        ("idade", "idade_fora_de_0_120"): ("130", None),
    }


@pytest.mark.parametrize("size", [1, 3, 5, 6, 23])
def test_samples_ids_without_replacement_when_all_criteria_overlap(spark, size):
    remaining_ids = [str(95 + index) for index in range(size)]
    expected = {}
    candidates_df = spark.createDataFrame(
        [(accident_id,) for accident_id in remaining_ids], "id STRING"
    )
    for k in range(min(5, size)):
        expected[k] = remaining_ids.pop(len(remaining_ids) * (k + 1) // 6)
    assert evidence.select_sample_ids(candidates_df, ["TRUE"] * 5) == expected


def test_cleaning_job_writes_all_tables_and_overwrites_on_rerun(
    spark, config, awkward, tmp_path
):
    raw_df = Dataset(spark, awkward).raw_rows()
    output_dir = str(tmp_path)
    clean.run(raw(spark, make_raw_row()), config, output_dir)
    for table in ("quarantine", "fields_for_review"):
        assert read_table(spark, f"{output_dir}/{table}").isEmpty()

    clean.run(raw_df, config, output_dir)
    clean.run_trial(raw_df, config, output_dir, first_rows=10)
    for table, statement in {
        "base": cleaning_sql.CLEAN_BASE,
        "persons": cleaning_sql.PERSONS,
        "quarantine": cleaning_sql.QUARANTINED_ROWS,
        "fields_for_review": cleaning_sql.FIELDS_FOR_REVIEW,
        "audit": cleaning_sql.CLEANING_AUDIT,
        "layout_labels": cleaning_sql.LAYOUT_LABELS,
        "reconciliation": cleaning_sql.ROW_RECONCILIATION,
        "before_after": cleaning_sql.QUALITY_BEFORE_AFTER,
        "class_composition": cleaning_sql.CLASS_COMPOSITION,
        "trial/base": cleaning_sql.SAMPLE_BASE.replace("LIMIT 5000", "LIMIT 10"),
    }.items():
        assert_same_rows(
            collect_rows(read_table(spark, f"{output_dir}/{table}")),
            run_sql(statement, awkward),
        )

    part_files = sorted((tmp_path / "persons").glob("part-*"))
    persons = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    sort_keys = [
        (len(row["id"]), row["id"], len(row["pesid"]), row["pesid"]) for row in persons
    ]
    assert sort_keys == sorted(sort_keys)
    assert (
        len(json.loads((tmp_path / "base_schema.json").read_text("utf-8"))["colunas"])
        == 44
    )


def test_diagnosis_job_writes_frequencies_and_summary(spark, config, awkward, tmp_path):
    diagnose.run(
        Dataset(spark, awkward).raw_rows().selectExpr("*", "1 AS nota"),
        config,
        str(tmp_path),
    )
    schema_diff = json.loads((tmp_path / "columns.json").read_text())
    assert schema_diff == {"ausentes": [], "extras": ["nota"]}
    assert_same_rows(
        collect_rows(read_table(spark, f"{tmp_path}/category_frequencies")),
        run_sql(diagnosis_sql.CATEGORY_FREQUENCIES, awkward),
    )
    summary = json.loads((tmp_path / "summary.json").read_text("utf-8"))
    assert [summary["granularidade"]] == run_sql(diagnosis_sql.GRAIN, awkward)
    assert [summary["datas_e_idades"]] == run_sql(diagnosis_sql.DATES_AND_AGES, awkward)
    assert summary["duplicatas_exatas"]["grupos"] == len(
        run_sql(diagnosis_sql.EXACT_DUPLICATES, awkward)
    )
    assert_same_rows(
        summary["conflitos_de_chave"], run_sql(diagnosis_sql.KEY_CONFLICTS, awkward)
    )
    assert_same_rows(
        summary["somas_de_vitimas"],
        run_sql(diagnosis_sql.VICTIM_SUM_INFLATION, awkward),
    )


def test_evidence_job_writes_tables_for_given_ids(spark, config, awkward, tmp_path):
    raw_df = Dataset(spark, awkward).raw_rows()
    valid_ids = ["5", "6"]
    unknown_id = "unknown"
    quarantined_id = "7"
    ids = [valid_ids[0], unknown_id, quarantined_id, valid_ids[1]]
    samples = collect_by_key(
        evidence_job.run(raw_df, config, str(tmp_path), ids), "criterio"
    )
    assert {criterion: row["id"] for criterion, row in samples.items()} == {
        0: "5",
        3: "6",
    }

    def read_output(table):
        return collect_rows(read_table(spark, f"{tmp_path}/{table}"))

    expected_changes = [
        row
        for row in run_sql(cleaning_sql.CELL_CHANGES, awkward)
        if row["id"] in valid_ids
    ]
    assert_same_rows(read_output("changes"), expected_changes)
    for table, land_use in (("before", "Não"), ("after", "Rural")):
        land_use_by_id = {row["id"]: row["uso_solo"] for row in read_output(table)}
        assert sorted(land_use_by_id) == valid_ids and land_use_by_id["6"] == land_use
    (most_overcounted,) = run_sql(diagnosis_sql.MOST_INFLATED_ACCIDENT, awkward)
    raw_ids = [row["id"] for row in read_output("inflated_raw")]
    assert raw_ids == [most_overcounted["id"]] * most_overcounted["linhas_brutas"]
    expected_clean_rows = [
        row
        for row in run_sql(cleaning_sql.CLEAN_BASE, awkward)
        if row["id"] == most_overcounted["id"]
    ]
    assert_same_rows(read_output("inflated_clean"), expected_clean_rows)
