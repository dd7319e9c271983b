"""Inject one synthetic defect at a time into a valid export and check exactly which rules fail."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import wreckon
from tests.builders import (
    MISSING_CLASS_OVERRIDES,
    base_row,
    make_dataframe,
    make_manifest,
    add_line_numbers,
    write_dataset,
)
from tests.support import collect_by_key
from wreckon.errors import BaseRejectedError
from wreckon.plans import analyze, train, validate
from wreckon.queries import analysis, modelling
from wreckon.schema import BASE_COLUMNS, FATAL, NO_VICTIMS
from wreckon.validation import gate
from wreckon.validation.gate import APPROVED, APPROVED_WITH_CAVEATS, REJECTED
from wreckon.validation.rules import Limits, Rulebook

ROW_COUNT = 120

# Each case is (overrides for the first row, expected critical failures, expected caveats).
CELL_DEFECTS = {
    "sound": ({}, [], []),
    "allowed absences": ({"br": "", "km": None, "sentido_via": ""}, [], []),
    "missing class with the right flags": (MISSING_CLASS_OVERRIDES, [], []),
    "repeated id": ({"id": "991"}, ["E007"], []),
    "repeated row": (base_row(1), ["E007", "E008"], []),
    "blank id": ({"id": " "}, ["C20-id", "E006"], ["C11-id", "X315"]),
    "impossible date": ({"data_inversa": "2025-02-30"}, ["T201"], []),
    "day-first date": (
        {"data_inversa": "14/03/2025"},
        ["C20-data_inversa", "T201"],
        [],
    ),
    "future date": ({"data_inversa": "2031-01-01", "ano": "2031"}, ["T202"], ["T203"]),
    "impossible time": ({"horario": "24:00:00"}, ["C20-horario", "T204"], []),
    "line end inside a text": ({"municipio": "VILA\nTESTE"}, [], []),
    "line end after a text": (
        {"delegacia": "DIST1\n", "uop": ""},
        [],
        ["C11-delegacia", "X315"],
    ),
    "unknown lane type": ({"tipo_pista": "Tripla"}, ["C50-tipo_pista"], []),
    "unsorted layout": ({"tracado_via": "Reta;Declive"}, [], ["C52-tracado_via"]),
    "unknown layout": ({"tracado_via": "Serra"}, [], ["C51-tracado_via"]),
    "negative count": ({"qtd_mortos": "-1"}, ["C40-qtd_mortos", "X301"], []),
    "decimal count": ({"qtd_pessoas": "3,0"}, ["C30-qtd_pessoas"], []),
    "empty addend": (
        {"qtd_feridos_graves": ""},
        ["C10-qtd_feridos_graves", "X301", "X302"],
        [],
    ),
    "forbidden absence": ({"uso_solo": ""}, ["C10-uso_solo"], []),
    "injured without victims": ({"classificacao_acidente": NO_VICTIMS}, ["X303"], []),
    "fatal without a death": ({"classificacao_acidente": FATAL}, ["X304"], []),
    "death among the injured": ({"qtd_mortos": "1", "qtd_pessoas": "3"}, ["X305"], []),
    "wrong weekend": ({"fim_de_semana": "Sim"}, ["X306"], []),
    "wrong month": ({"mes": "2"}, ["X307"], []),
    "wrong hour and band": (
        {"hora": "7", "faixa_horaria": "Manhã"},
        ["X308a", "X308b"],
        [],
    ),
    "wrong weekday": ({"dia_semana_calculado": "Sexta-feira"}, ["X309"], []),
    "missing class unflagged": ({"classificacao_acidente": ""}, ["X310"], ["M404"]),
    "missing class yet eligible": (
        {"classificacao_acidente": "", "alvo_ausente": "Sim"},
        ["X311"],
        ["M404"],
    ),
    "implausible place": ({"km": "0,0", "qtd_veiculos": "0"}, [], ["X312", "X313"]),
    "abroad": ({"latitude": "6,00000001"}, [], ["C40-latitude", "X314"]),
    "reason on an eligible row": ({"motivo_inelegibilidade": "nota"}, ["X316"], []),
    "bad training flag": (
        {"elegivel_modelo": "sim"},
        ["C50-elegivel_modelo", "M402"],
        [],
    ),
}
BATCH_DEFECTS = {
    "missing column": (
        {"columns": [name for name in BASE_COLUMNS if name != "tipo_pista"]},
        ["E001"],
        [],
    ),
    "doubled column": ({"columns": [*BASE_COLUMNS, "uf"]}, ["E002"], []),
    "exported index": ({"columns": ["", *BASE_COLUMNS]}, ["E003"], ["E004"]),
    "wrong declared size": ({"ocorrencias_declaradas": ROW_COUNT + 1}, ["M401"], []),
}
DEFECTS = CELL_DEFECTS | BATCH_DEFECTS
BATCH_IDS = {name: batch_id for batch_id, name in enumerate(DEFECTS)}


@pytest.fixture(scope="module")
def book(config):
    return Rulebook(config, Limits(audit_day=date(2026, 1, 1)))


@pytest.fixture(scope="module")
def outcome(spark, book, tmp_path_factory):
    drafts, manifests = [], []
    for name, batch_id in BATCH_IDS.items():
        rows = [base_row(index, lote=batch_id) for index in range(ROW_COUNT)]
        rows[0] |= CELL_DEFECTS.get(name, [{}])[0]
        drafts += rows
        manifests.append(
            make_manifest(batch_id, ROW_COUNT, **BATCH_DEFECTS.get(name, [{}])[0])
        )
    result = validate.run(
        make_dataframe(spark, "occurrence_drafts", add_line_numbers(drafts, "linha")),
        make_dataframe(spark, "draft_manifests", manifests),
        book,
        str(tmp_path_factory.mktemp("validation")),
    )
    return collect_by_key(result.rules, "lote", "regra"), collect_by_key(
        result.verdicts, "lote"
    )


@pytest.mark.parametrize("defect", DEFECTS)
def test_each_defect_triggers_expected_rules(outcome, defect):
    _, critical_failures, caveats = DEFECTS[defect]
    verdict = outcome[1][BATCH_IDS[defect]]
    assert (verdict["criticas_falhadas"], verdict["ressalvas"]) == (
        critical_failures,
        caveats,
    )
    expected_status = (
        REJECTED
        if critical_failures
        else APPROVED_WITH_CAVEATS if caveats else APPROVED
    )
    assert (verdict["status_global"], verdict["codigo_saida"]) == (
        expected_status,
        int(bool(critical_failures)),
    )


def test_valid_export_passes_all_177_rules(outcome):
    assert outcome[1][BATCH_IDS["sound"]]["passou"] == 177


def test_rules_for_missing_column_are_unverified(outcome):
    rules, verdicts = outcome
    batch_id = BATCH_IDS["missing column"]
    assert verdicts[batch_id]["criticas_nao_verificadas"] == ["C1-tipo_pista"]
    assert (batch_id, "C50-tipo_pista") not in rules


def test_failed_rules_include_examples(outcome):
    rules = outcome[0]

    def get_examples(defect, rule_id):
        return [
            (row["id"], row["valores"])
            for row in rules[BATCH_IDS[defect], rule_id]["exemplos"]
        ]

    assert get_examples("unknown lane type", "C50-tipo_pista") == [("990", ["Tripla"])]
    assert get_examples("repeated id", "E007") == [("991", ["991"])] * 2
    assert get_examples("doubled column", "E002") == [(None, ["uf"])]
    assert get_examples("sound", "C50-tipo_pista") == []
    assert all(rule["descricao"] for rule in rules.values())


def test_rejected_base_table_blocks_downstream_jobs(spark, config, book, tmp_path):
    base_df = make_dataframe(
        spark,
        "occurrences",
        [*map(base_row, range(ROW_COUNT)), base_row(ROW_COUNT, uso_solo="Sim")],
    )
    with pytest.raises(BaseRejectedError, match="C50-uso_solo"):
        analyze.run(base_df, book, str(tmp_path))
    with pytest.raises(BaseRejectedError, match="C50-uso_solo"):
        train.run(base_df, config.model_inputs, book, str(tmp_path))
    with pytest.raises(BaseRejectedError, match="E001"):
        gate.enforce_gate(base_df.drop("uop"), book)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "query", [analysis.analyze_severity, modelling.train_balanced_tree]
)
def test_gated_queries_return_no_rows_for_rejected_base_table(spark, tmp_path, query):
    rows = [*map(base_row, range(ROW_COUNT)), base_row(ROW_COUNT, qtd_pessoas="0")]
    assert query(spark, write_dataset(tmp_path, occurrences=rows)).isEmpty()


def test_validator_does_not_import_cleaning_modules():
    script = "import sys, wreckon.validation.gate, wreckon.validation.exports; print(*sys.modules)"
    root = Path(wreckon.__file__).parent.parent
    loaded_modules = subprocess.check_output(
        [sys.executable, "-c", script], cwd=root, text=True
    ).split()
    cleaning_modules = (
        "accidents",
        "functions.text",
        "functions.numbers",
        "functions.dates",
    )
    assert not {f"wreckon.{name}" for name in cleaning_modules} & set(loaded_modules)
