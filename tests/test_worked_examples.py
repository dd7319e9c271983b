"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest

from tests.builders import (
    base_row,
    make_manifest,
    add_line_numbers,
    raw_line,
    make_raw_row,
    write_dataset,
)
from tests.support import collect_rows, run_sql
from wreckon.queries import (
    analysis,
    cleaning,
    cleaning_sql,
    diagnosis,
    modelling,
    operations,
    validation,
)
from wreckon.schema import BASE_COLUMNS, FATAL, INJURED, NO_VICTIMS, RAW_FIELDS


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows (numbered 1, 4, 7, ...) and return sorted result tuples."""

    def run_query(
        query, *columns, raw=(), base=(), drafts=(), manifests=(), where="TRUE"
    ):
        data_dir = write_dataset(
            tmp_path,
            accident_rows=add_line_numbers(raw)[::-1],
            occurrences=list(base),
            occurrence_drafts=add_line_numbers(
                [{"lote": 1} | row for row in drafts], "linha"
            ),
            draft_manifests=list(manifests),
        )
        rows = collect_rows(
            query(spark, data_dir).filter(where).select(*columns or "*")
        )
        return sorted((tuple(row.values()) for row in rows), key=str)

    return run_query


def make_accident_rows(count: int, severity: str, **overrides) -> list[dict]:
    return [base_row(0, severity, **overrides)] * count


def test_top_categories_break_ties_by_first_line_and_count_all_categories(run):
    states = ["Z", "Y", "NA", None, "Y", "Z", *"JIHGFEDCB"]
    result = run(
        diagnosis.top_categories,
        raw=[make_raw_row(uf=uf) for uf in states],
        where="coluna = 'uf'",
    )
    assert [row[2:] for row in sorted(result)] == [
        ("Z", 2, 12),
        ("Y", 2, 12),
        ("<AUSENTE>", 2, 12),
        *((uf, 1, 12) for uf in "JIHGFED"),
    ]


def test_grain_counts_null_in_pairs_but_not_in_ids(run):
    rows = [
        make_raw_row(),
        make_raw_row(),
        make_raw_row(causa_acidente="Chuva"),
        make_raw_row(pesid="NA"),
        make_raw_row(id=" 100"),
        make_raw_row(id="7"),
        make_raw_row(id=None),
        make_raw_row(id="null"),
    ]
    assert run(diagnosis.grain_discovery, raw=rows) == [(8, 3, 5, 6, 2.667)]


def test_format_failures_check_pattern_only_and_report_first_five(run):
    days = ["2025-02-30", " 2025-01-04 ", "NA", "  ", " 4/1/25", "x", "x", "y", "z"]
    assert run(
        diagnosis.format_failures, raw=[make_raw_row(data_inversa=day) for day in days]
    ) == [
        ("data_inversa", 1, 10, "", 6),
        ("data_inversa", 2, 13, "4/1/25", 6),
        ("data_inversa", 3, 16, "x", 6),
        ("data_inversa", 4, 19, "x", 6),
        ("data_inversa", 5, 22, "y", 6),
    ]


def test_date_age_profile_compares_dates_as_strings_and_classifies_negative_ages(run):
    date_age_pairs = [
        ("2025-02-30", "-1"),
        ("2025-02-30", " -1"),
        (" 31/12/2024", "-2"),
        ("ontem", "-1,5"),
        ("NA", "-0"),
    ]
    rows = [make_raw_row(data_inversa=day, idade=age) for day, age in date_age_pairs]
    assert run(diagnosis.date_age_profile, raw=rows) == [
        (2, 1, 1, "2025-02-30", "ontem", 2, 1)
    ]


def test_victim_counts_use_first_row_per_accident_and_person(run):
    fatality = {"feridos_leves": "0", "mortos": "1"}
    rows = [
        make_raw_row(**fatality),
        make_raw_row(**fatality),
        make_raw_row(id="2"),
        make_raw_row(id="2", **fatality),
        make_raw_row(pesid=None, mortos="x"),
    ]
    assert run(diagnosis.victim_sum_inflation, raw=rows) == [
        ("feridos_graves", 0, 0, 3, None),
        ("feridos_leves", 2, 2, 3, 1.0),
        ("ilesos", 0, 0, 3, None),
        ("mortos", 3, 1, 3, 3.0),
    ]


def test_unmapped_categories_group_by_normalized_value_and_count_each_row_once(run):
    rows = [
        make_raw_row(tracado_via="Reta;Vão;VAO", condicao_metereologica="Ignorado"),
        make_raw_row(tracado_via="Vão", condicao_metereologica="ignorado"),
    ]
    assert run(cleaning.unmapped_categories, raw=rows) == [
        ("condicao_metereologica", "ignorado", 1, 1, "ignorado"),
        ("tracado_via", "vao", 2, 2, "VAO"),
    ]


def test_level_consistency_distinguishes_conflicts_from_first_row_nulls(run):
    rows = [
        make_raw_row(idade=None),
        make_raw_row(idade="30"),
        make_raw_row(idade="31"),
        make_raw_row(pesid="2", sexo=None),
        make_raw_row(pesid="2"),
        make_raw_row(pesid=None, marca="OUTRA"),
        make_raw_row(id="held", idade="1"),
        make_raw_row(id="held", idade="2", uf="SP"),
    ]
    assert run(
        cleaning.level_consistency,
        raw=rows,
        where="com_conflito + perdidos_na_primeira > 0",
    ) == [
        ("idade", "pessoa", 2, 1, 1),
        ("marca", "veiculo", 1, 1, 0),
        ("sexo", "pessoa", 2, 0, 1),
    ]


def test_victims_by_cause_attributes_full_accident_totals_to_each_cause(run):
    rain = {"causa_acidente": "Chuva", "causa_principal": "Não"}
    rows = [
        make_raw_row(),
        make_raw_row(**rain),
        make_raw_row(pesid="2", feridos_leves="0", mortos="1"),
        make_raw_row(id="2"),
    ]
    assert run(cleaning.victims_by_cause, raw=rows) == [
        ("causa_acidente", "Chuva", 1, 0, 2, 1, 1),
        ("causa_acidente", "Sono", 2, 2, 3, 2, 1),
        ("tipo_acidente", "Capotamento", 2, 2, 3, 2, 1),
    ]


def test_quarantine_reasons_report_only_conflicting_standardized_values(run):
    rows = [
        make_raw_row(uf="sp", km=None),
        make_raw_row(uf="BA", tipo_pista=" simples"),
        make_raw_row(),
        make_raw_row(id=None),
    ]
    assert run(cleaning.quarantine_reasons, raw=rows) == [("100", "uf", "BA", "SP")]


def test_weekday_mismatches_ignore_case_and_accents(run):
    rows = [
        make_raw_row(id=accident_id, dia_semana=day)
        for accident_id, day in (("9", "domingo"), ("10", "Domingo"), ("1", "SABADO"))
    ]
    assert run(cleaning.weekday_divergences, raw=rows) == [
        ("Domingo", "Sábado", 2, "10")
    ]


def test_conversion_failures_report_first_source_row_of_each_failed_value(run):
    invalid = make_raw_row(
        data_inversa="2025-02-30", horario=" 24:00:00", br="38,5", km="1.2.3"
    )
    rows = [
        invalid | {"km": "NA", "idade": "30,5"},
        invalid | {"mortos": "x"},
        invalid,
        make_raw_row(id="2", br="381,0", idade="999"),
        make_raw_row(id="held", km="x", ilesos="x"),
        make_raw_row(id="held", km="y"),
    ]
    columns = ("linha_origem", "coluna", "id", "pesid", "valor_original", "motivo")
    assert run(cleaning.conversion_failures, *columns, raw=rows) == [
        (1, "br", "100", None, "38,5", "inteiro_invalido"),
        (1, "data_inversa", "100", None, "2025-02-30", "data_invalida"),
        (1, "horario", "100", None, "24:00:00", "horario_invalido"),
        (1, "idade", "100", "1", "30,5", "inteiro_invalido"),
        (4, "km", "100", None, "1.2.3", "numero_invalido"),
    ]


def test_person_outcomes_deduplicate_persons_and_use_ten_year_age_buckets(run):
    ages = {"1": "9", "2": "10", "3": "80", "4": "121"}
    rows = [
        make_raw_row(pesid=person_id, idade=age) for person_id, age in ages.items()
    ] * 2
    rows.append(make_raw_row(id="2", idade="120", feridos_leves=None, mortos="1"))
    columns = ("categoria", "pessoas", "ocorrencias", "pct_feridos", "pct_mortos")
    assert run(
        cleaning.person_outcomes, *columns, raw=rows, where="dimensao = 'faixa_etaria'"
    ) == [
        ("(ausente)", 1, 1, 100.0, 0.0),
        ("0-9", 1, 1, 100.0, 0.0),
        ("10-19", 1, 1, 100.0, 0.0),
        ("80+", 2, 2, 50.0, 50.0),
    ]


def test_road_hotspots_break_ties_between_overlapping_segments_by_lowest_km(run):
    kilometres = ["0,0", "0,1", "10,9", "12,0", "17,0", "17,5", "19,0", "40,0", "x"]
    assert run(
        analysis.road_hotspots, base=[base_row(0, FATAL, km=km) for km in kilometres]
    ) == [("MG", 381, 10, 2, 2, 2, 2, 2), ("MG", 381, 17, 1, 3, 3, 3, 3)]


def test_violations_are_traced_to_distinct_source_rows(run):
    invalid = make_raw_row(tipo_pista="Tripla")
    rows = [
        make_raw_row(id="2"),
        invalid,
        invalid | {"arquivo_origem": "repeat.csv"},
        invalid | {"id": " 100", "pesid": "2", "arquivo_origem": "abril.csv"},
        invalid | {"id": "3"},
        invalid | {"id": "3", "uf": "SP"},
    ]
    assert run(validation.trace_violations, raw=rows) == [
        (
            "100",
            "C50-tipo_pista",
            "critico",
            ["Tripla"],
            2,
            4,
            ["abril.csv", "janeiro.csv"],
        )
    ]


def test_contract_change_impact_reports_changed_results_and_verdict(run):
    drafts = [
        base_row(0, km="0,0"),
        base_row(1, latitude="-30,00000000"),
        base_row(2, municipio=""),
        base_row(31),
    ]
    columns = ("regra", "violacoes_antes", "violacoes_depois", "veredito_depois")
    result = run(
        validation.contract_change_impact,
        *columns,
        drafts=drafts,
        manifests=[make_manifest(1, 4)],
    )
    assert [row[:3] for row in result] == [
        ("C10-municipio", 1, 1),
        ("C40-latitude", 0, 1),
        ("T202", 0, 1),
        ("X312", 1, 0),
        ("X314", 0, 1),
    ]
    assert {row[3] for row in result} == {"REPROVADA"}


def test_provenance_records_source_checksum_and_base_fingerprint_per_stage(
    spark, tmp_path
):
    header = ";".join(RAW_FIELDS)
    files = {
        "b": [header, raw_line(make_raw_row()), raw_line(make_raw_row(pesid="2"))],
        "a": ["torn"],
    }
    lines = [
        {"arquivo": name, "conteudo": line.encode("latin-1")}
        for name in files
        for line in files[name]
    ]
    data_dir = write_dataset(
        tmp_path,
        accident_file_lines=add_line_numbers(lines),
        accident_rows=add_line_numbers([make_raw_row(), make_raw_row(pesid="2")]),
    )
    contents = {name: "".join(f"{line}\n" for line in files[name]) for name in "ab"}
    checksums = "".join(
        f"{sha256(text.encode('latin-1')).hexdigest()} {name}\n"
        for name, text in contents.items()
    )
    base_fingerprint = run_sql(cleaning_sql.RUN_FINGERPRINTS, data_dir)[0]["impressao"]
    stages = collect_rows(operations.run_provenance(spark, data_dir))
    assert {row.pop("sha256_arquivos") for row in stages} == {
        sha256(checksums.encode()).hexdigest()
    }
    assert len({row.pop("impressao_contrato") for row in stages} - {None}) == 1
    assert [tuple(row.values()) for row in stages] == [
        ("ingestao", 4, None, None, None),
        ("diagnostico", 2, None, None, None),
        ("limpeza", 2, base_fingerprint, "1.0.0", None),
        ("validacao", 1, base_fingerprint, "1.0.0", "APROVADA_COM_RESSALVAS"),
        ("analise", 1, base_fingerprint, "1.0.0", "APROVADA_COM_RESSALVAS"),
    ]


def test_duplicate_key_rows_distinguish_exact_duplicates_from_conflicting_versions(run):
    drafts = [
        base_row(0),
        base_row(0, lote=2, entradas_ausentes=None),
        base_row(0, uf="SP"),
        base_row(0, id="990 "),
        base_row(1, id=""),
        base_row(2, id=None),
    ]
    assert sorted(run(validation.duplicate_key_rows, drafts=drafts)) == [
        (1, 1, "990", 3, 2, 2, True),
        (4, 2, "990", 3, 2, 2, True),
        (7, 1, "990", 3, 2, 2, False),
        (13, 1, "", 2, 1, 2, False),
        (16, 1, "", 2, 1, 2, False),
    ]


def test_audit_compares_declared_and_measured_metrics(run):
    drafts = [
        base_row(0, FATAL),
        base_row(0, FATAL),
        base_row(1, qtd_mortos="3,0", km=None),
        base_row(2, lote=9),
    ]
    result = run(
        validation.audited_before_after,
        drafts=drafts,
        manifests=[make_manifest(1, 3, ids_brutos=None)],
    )
    assert result == [
        (1, "celulas_vazias", None, 7),
        (1, "duplicatas_exatas", 2, 1),
        (1, "ids_distintos", None, 2),
        (1, "linhas", 14, 3),
        (1, "mortos_por_linha", 9, 2),
        (1, "mortos_por_pessoa", 4, 2),
    ]


def test_exports_are_counted_by_rule_and_status(run):
    without_km = [name for name in BASE_COLUMNS if name != "km"]
    manifests = [
        make_manifest(1, 2),
        make_manifest(2, 1, reconciliar=False),
        make_manifest(3, 5, without_km),
    ]
    drafts = [
        base_row(0, km="0,0"),
        base_row(1, km="0,0"),
        base_row(2, lote=2, km="0,1"),
    ]
    columns = (
        "regra",
        "passou",
        "falhou",
        "nao_verificada",
        "nao_aplicavel",
        "violacoes",
    )
    rule_filter = "regra IN ('M401', 'X312')"
    assert run(
        validation.rule_status_counts,
        *columns,
        drafts=drafts,
        manifests=manifests,
        where=rule_filter,
    ) == [("M401", 1, 1, 0, 1, 1), ("X312", 1, 1, 1, 0, 2)]


def test_typed_reload_nullifies_and_reports_failed_casts(run):
    overrides = {
        "id": "007",
        "data_inversa": "2025-02-30",
        "uf": "NA",
        "km": "1,000000005",
        "qtd_pessoas": "3,0",
    }
    result = run(
        validation.typed_reload,
        *overrides,
        "falhas",
        drafts=[base_row(0, **overrides), base_row(0, km="")],
    )
    assert result == [
        (
            "007",
            None,
            "NA",
            Decimal("1.00000001"),
            None,
            ["data_inversa", "qtd_pessoas"],
        ),
        ("990", date(2025, 1, 1), "MG", None, 2, []),
    ]


def test_volume_series_excludes_weather_categories_below_200_accidents(run):
    base = [
        *make_accident_rows(
            199, FATAL, condicao_metereologica="Neve", dia_semana="Domingo"
        ),
        *make_accident_rows(
            200, "Ignorado", condicao_metereologica="", dia_semana="Algum"
        ),
        *make_accident_rows(600, INJURED, dia_semana=""),
        base_row(0, classificacao_acidente="", condicao_metereologica="Neve"),
    ]
    assert run(
        analysis.volume_series, base=base, where="dimensao <> 'faixa_horaria'"
    ) == [
        ("condicao_metereologica", "(ausente)", 1, 200, 25.0),
        ("condicao_metereologica", "Céu Claro", 2, 600, 75.0),
        ("dia_semana", "Algum", 2, 200, 50.1),
        ("dia_semana", "Domingo", 1, 199, 49.9),
    ]


def test_layout_components_are_deduplicated_and_flagged_as_small_samples_below_200(run):
    base = [
        *make_accident_rows(199, INJURED, tracado_via="Reta; Ponte ;Reta"),
        *make_accident_rows(1, FATAL),
        *make_accident_rows(1, NO_VICTIMS, tracado_via=" ; "),
        *make_accident_rows(1, "Ignorado"),
    ]
    assert run(analysis.severity_by_layout_component, base=base) == [
        ("(ausente)", 1, 0, 0, 1, 100.0, 0.0, 0.0, "Sim"),
        ("Ponte", 0, 199, 0, 199, 0.0, 100.0, 0.0, "Sim"),
        ("Reta", 0, 199, 1, 200, 0.0, 99.5, 0.5, "Não"),
    ]


def test_state_and_month_subtotals_sum_to_grand_total(run):
    base = [
        *make_accident_rows(1, FATAL),
        *make_accident_rows(31, INJURED, uf="", qtd_feridos="x"),
    ]
    columns = (
        "nivel",
        "uf",
        "mes",
        "total_no_grupo",
        "feridos",
        "mortos",
        "pct_fatais",
    )
    assert run(analysis.severity_by_state_month, *columns, base=base) == [
        ("mes", "(todos)", "1", 32, 1, 1, 3.13),
        ("total", "(todos)", "(todos)", 32, 1, 1, 3.13),
        ("uf", "(ausente)", "(todos)", 31, 0, 0, 0.0),
        ("uf", "MG", "(todos)", 1, 1, 1, 100.0),
        ("uf_mes", "(ausente)", "1", 31, 0, 0, 0.0),
        ("uf_mes", "MG", "1", 1, 1, 1, 100.0),
    ]


def test_association_counts_unobserved_combinations(run):
    base = [
        *make_accident_rows(4, FATAL, tipo_pista="Dupla"),
        *make_accident_rows(2, FATAL),
        *make_accident_rows(4, INJURED),
    ]
    assert run(
        analysis.severity_association,
        base=base,
        where="entrada IN ('mes', 'tipo_pista')",
    ) == [
        ("mes", 1, 10, 0, pytest.approx(0), 0),
        ("tipo_pista", 2, 10, 1, pytest.approx(40 / 9), pytest.approx(2 / 3)),
    ]


def test_severity_pattern_support_and_lift_thresholds_are_inclusive(run):
    groups = {"Dupla": (100, 100), "Múltipla": (199, 0), "Simples": (101, 500)}
    base = [
        row
        for lane_type, (fatal, injured) in groups.items()
        for row in make_accident_rows(fatal, FATAL, tipo_pista=lane_type)
        + make_accident_rows(injured, INJURED, tipo_pista=lane_type)
    ]
    assert run(analysis.severity_patterns, base=base, where="tamanho = 1") == [
        ("tipo_pista=Dupla", FATAL, 1, 200, 100, 1.25),
        ("tipo_pista=Simples", INJURED, 1, 601, 500, pytest.approx(500 / 601 / 0.6)),
    ]


TWO_LANE_TYPES = [
    base_row(0),
    base_row(0, tipo_pista=""),
    base_row(0, tipo_pista="Dupla", elegivel_modelo="Não"),
]


def test_one_hot_vocabulary_indexes_categories_from_eligible_rows_only(run):
    assert run(
        modelling.one_hot_vocabulary,
        base=TWO_LANE_TYPES,
        where="indice BETWEEN 6 AND 8",
    ) == [
        (6, "tipo_pista", "(ausente)", "tipo_pista_(ausente)", 1),
        (7, "tipo_pista", "Simples", "tipo_pista_Simples", 1),
        (8, "tracado_via", "Reta", "tracado_via_Reta", 2),
    ]


def test_one_hot_encoding_sets_no_index_for_unknown_category(run):
    drafts = [base_row(0, tipo_pista=None), base_row(0, tipo_pista="Dupla", mes="1 ")]
    assert run(modelling.one_hot_encoding, base=TWO_LANE_TYPES, drafts=drafts) == [
        (1, 10, [0, 1, 2, 3, 4, 5, 6, 8, 9], []),
        (4, 10, [0, 1, 2, 4, 5, 8, 9], ["mes", "tipo_pista"]),
    ]
