"""Small edge-case tables for tests. All values are synthetic and deliberately corrupted."""

import unicodedata
from datetime import UTC, datetime
from random import Random

from tests.builders import (
    MANIFEST_METRICS,
    MISSING_CLASS_OVERRIDES,
    base_row,
    make_manifest,
    add_line_numbers,
    raw_line,
    make_raw_row,
)
from wreckon.schema import (
    ACCIDENT_ATTRIBUTES,
    BASE_COLUMNS,
    FATAL,
    INDICATORS,
    INJURED,
    NO_VICTIMS,
    RAW_FIELDS,
)

EM_SPACE = chr(0x2003)
ZERO_WIDTH = chr(0x200B)
BYTE_ORDER_MARK = chr(0xFEFF)

COMMON_EDGE_CASES = (
    None,
    "",
    "NA",
    "na",
    "N/A",
    "(null)",
    "NULL",
    " NA ",
    " ",
    "\t",
    ZERO_WIDTH,
    "x",
    "0",
    "<AUSENTE>",
    "Ignorado",
    "ignorado",
    " Não  Informado",
    "Inválido",
    "NA/NA",
    'a;"b"',
    "#1",
    "it's\\${x}",
    "\N{GRINNING FACE}" * 30,
    chr(0xFFFD),
    "long " * 900,
)
NUMERIC_EDGE_CASES = (
    "-1",
    "-0",
    "007",
    "120",
    "121",
    "120,5",
    "120.000",
    "3,0",
    "0,25",
    "-0,04",
    "0,09",
    "12.5",
    "999999999",
    "1234567890",
    "1e3",
    "1d",
    "+1",
    "1,",
    ",5",
    "2000,000000000000000000000001",
    "-34,000000005",
    "999999999,999999995",
    "\N{ARABIC-INDIC DIGIT ONE}",
)
EDGE_CASES_BY_FIELD = {
    "data_inversa": (
        "2025-02-30",
        "2024-02-29",
        "2025-3-4",
        "14/03/2025",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2026-09-12",
        "2026-09-13",
        "9999-12-31",
        "2025-12-31",
        "2025-01-04T00",
    ),
    "horario": (
        "00:00:00",
        "05:59:59",
        "06:00:00",
        "17:59:59",
        "24:00:00",
        "7:00:00",
        "12:60:00",
    ),
    "dia_semana": ("domingo", "SABADO", "terca-feira", "Feriado", "FERIADO"),
    "tracado_via": (
        "Reta;Declive",
        "Reta;;Reta; Declive ",
        ";",
        " ; ",
        "TUNEL;túnel",
        "Serra;SERRA;Curva",
        "Aclive;Curva",
        f"Em{EM_SPACE}Obras",
        "Curva;",
    ),
    "uso_solo": ("Sim", "NÃO", "Urbano", "urbano"),
    "uf": ("sp", "ß", "XX"),
    "condicao_metereologica": ("Ignorado", "ceu claro", "Granizo"),
    "sentido_via": ("Não Informado", "NAO INFORMADO "),
    "classificacao_acidente": (FATAL, NO_VICTIMS, "sem vítimas"),
    "causa_principal": ("SIM", "sím", "Não"),
    **dict.fromkeys(
        ("fim_de_semana", "alvo_ausente", "elegivel_modelo"), ("Sim", "Não", "sim")
    ),
    **dict.fromkeys(
        ("br", "km", "idade", "latitude", "longitude", "ano", "mes", "hora"),
        NUMERIC_EDGE_CASES,
    ),
    **dict.fromkeys(
        (*INDICATORS, *(name for name in BASE_COLUMNS if "qtd_" in name)),
        NUMERIC_EDGE_CASES,
    ),
}
FORMAT_MUTATIONS = (
    lambda text: f" {text}\t",
    lambda text: f"{text}\n",
    lambda text: f"{BYTE_ORDER_MARK}{text}{ZERO_WIDTH}",
    lambda text: EM_SPACE + text.replace(" ", "\r\n") + "\x85",
    lambda text: text.replace(" ", "\xa0 "),
    lambda text: unicodedata.normalize("NFD", text),
)


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate all six data tables, each with its rows in random order."""
    rng = Random(seed)
    drafts, manifests = _generate_drafts(rng)
    rows_by_table = {
        "accident_rows": _raw_rows(rng),
        "accident_revisions": _generate_revisions(rng),
        "accident_file_lines": _generate_file_lines(rng),
        "occurrences": _generate_published_base(rng),
        "occurrence_drafts": drafts,
        "draft_manifests": manifests,
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _inject_edge_cases(rng: Random, row: dict, fields, probability: float) -> dict:
    overrides = {
        name: rng.choice(
            EDGE_CASES_BY_FIELD[name]
            if name in EDGE_CASES_BY_FIELD and rng.random() < 0.7
            else COMMON_EDGE_CASES
        )
        for name in fields
        if rng.random() < probability
    }
    return row | overrides


def _add_format_noise(rng: Random, row: dict, fields, probability: float) -> dict:
    sampled_fields = [
        name for name in fields if row[name] and rng.random() < probability
    ]
    return row | {
        name: rng.choice(FORMAT_MUTATIONS)(row[name]) for name in sampled_fields
    }


def _generate_accident_rows(
    rng: Random, accident_id: str | None, num_rows: int, month: int | None = None
) -> list[dict]:
    template_row = _inject_edge_cases(
        rng, make_raw_row(id=accident_id), ACCIDENT_ATTRIBUTES, 0.35
    )
    detail_fields = [
        name for name in RAW_FIELDS if name not in ("id", *ACCIDENT_ATTRIBUTES)
    ]
    rows = []
    for _ in range(num_rows):
        received_month = month or rng.choice((3, 3, 6, 7, 11))
        row = (
            template_row
            | dict.fromkeys(INDICATORS, "0")
            | {
                "arquivo_origem": f"mes_{received_month}.csv",
                "recebido_em": datetime(2025, received_month, 1, tzinfo=UTC),
                "pesid": str(rng.randrange(1 + num_rows // 2)),
                "id_veiculo": str(rng.randrange(1 + num_rows // 3)),
                "causa_acidente": rng.choice(("Sono", "sono", "Óleo na pista")),
                "causa_principal": rng.choice(("Sim", "Não")),
                "ordem_tipo_acidente": rng.choice(("1", "2", "01")),
                "tipo_acidente": rng.choice(("Capotamento", "Colisão frontal")),
                rng.choice(INDICATORS): "1",
                rng.choice(ACCIDENT_ATTRIBUTES): None,
            }
        )
        if num_rows < 50:
            row = _add_format_noise(
                rng,
                _inject_edge_cases(rng, row, ACCIDENT_ATTRIBUTES, 0.003),
                RAW_FIELDS,
                0.04,
            )
        rows.append(_inject_edge_cases(rng, row, detail_fields, 0.12))
    return rows


def _raw_rows(rng: Random) -> list[dict]:
    ids = [
        *map(str, range(940, 1080)),
        None,
        "NA",
        " NA ",
        " ",
        "abc",
        "0941",
        " 77 ",
        "-5",
    ]
    rows = [
        row
        for accident_id in ids
        for row in _generate_accident_rows(rng, accident_id, rng.randint(1, 8))
    ]
    rows += _generate_accident_rows(rng, "5", len(rows) // 2)
    rows += [
        row | {"recebido_em": datetime(2025, 12, 1, tzinfo=UTC)}
        for row in rng.sample(rows, 60)
    ]
    rows += [
        make_raw_row(id="6", marca=null_token)
        for null_token in (None, "", "NA", "null")
    ]
    rows += [
        make_raw_row(id="7", delegacia="a", uop="bc"),
        make_raw_row(id="7", delegacia="ab", uop="c"),
    ]
    rng.shuffle(rows)
    return add_line_numbers(rows, start=-300)


def _generate_revisions(rng: Random) -> list[dict]:
    ids = [*map(str, range(1030, 1090)), None, "77"]
    versions = [
        (accident_id, month)
        for accident_id in ids
        for month in rng.sample((8, 9), rng.randint(1, 2))
    ]
    rows = [
        row
        for accident_id, month in versions
        for row in _generate_accident_rows(rng, accident_id, rng.randint(1, 6), month)
    ]
    return add_line_numbers([*rows, make_raw_row(id="6", marca="outra")])


def _generate_file_lines(rng: Random) -> list[dict]:
    column_aliases = {"classificacao_acidente": "classificação_acidente"}
    headers = {
        "plain": RAW_FIELDS,
        "reordered": (*reversed(RAW_FIELDS), "extra", ""),
        "respelled": tuple(column_aliases.get(name, name) for name in RAW_FIELDS),
        "colliding": (*RAW_FIELDS, "condicao_meteorologica", "x", "x"),
        "incomplete": (" id", *RAW_FIELDS[1:-1]),
    }
    files = {
        "header_only": [";".join(RAW_FIELDS)],
        "blank": ["", "1"],
        "torn": ['"id";"pes', "1;2"],
    }
    for file_name, header in headers.items():
        rows = [
            _inject_edge_cases(rng, make_raw_row(), RAW_FIELDS, 0.1)
            for _ in range(150 if file_name == "plain" else 9)
        ]
        valid = raw_line(make_raw_row(), header)
        unquoted = ";".join("1" for _ in header)
        files[file_name] = [
            ";".join(header),
            *(raw_line(row, header) for row in rows),
            valid,
            valid,
            unquoted,
            "",
            " ",
            ";" * (len(header) - 1),
            valid[:-1],
            valid + ";",
            valid + " ",
            unquoted[2:],
            'a"b' + unquoted[1:],
            '"a"b' + unquoted[1:],
            '""""' + unquoted[1:],
            unquoted + "\r",
            '"' + '"";' * 5000 + '"' + unquoted[1:],
        ]
    return add_line_numbers(
        [
            {"arquivo": file_name, "conteudo": line.encode("latin-1", "replace")}
            for file_name, lines in files.items()
            for line in lines
        ]
    )


def _generate_published_base(rng: Random) -> list[dict]:
    """Generate a base table with no critical violations.

    Urban accidents tend to be less severe, and accidents on curves are more often fatal.
    """
    rows = []
    noncritical_fields = (
        "municipio",
        "fase_dia",
        "condicao_metereologica",
        "tracado_via",
        "km",
        "uop",
    )
    for i in range(1500):
        location = {
            "uso_solo": rng.choice(("Urbano", "Rural")),
            "tracado_via": rng.choice(("Reta", "Curva")),
        }
        severity_weights = (
            5 if location["uso_solo"] == "Urbano" else 1,
            6,
            4 if location["tracado_via"] == "Curva" else 0.5,
        )
        (severity,) = rng.choices((NO_VICTIMS, INJURED, FATAL), severity_weights)
        overrides = {
            0: MISSING_CLASS_OVERRIDES,
            1: {"classificacao_acidente": "Ignorado"},
        }.get(i % 40, {})
        row = _inject_edge_cases(
            rng,
            base_row(i, severity, **location, **overrides),
            noncritical_fields,
            0.08,
        )
        rows.append(_add_format_noise(rng, row, noncritical_fields, 0.02))
    return rows


def _generate_drafts(rng: Random) -> tuple[list[dict], list[dict]]:
    missing_columns = ("id", "data_inversa", "elegivel_modelo", "uop")
    manifests = [
        make_manifest(1, 120, cabecalho=BYTE_ORDER_MARK + ";".join(BASE_COLUMNS)),
        make_manifest(2, 400, linhas_mantidas=2**63 - 1),
        make_manifest(
            3,
            20,
            [name for name in BASE_COLUMNS if name not in missing_columns],
            reconciliar=False,
        ),
        make_manifest(
            4,
            20,
            ("", " ", "Unnamed: 0", "INDEX", "level_0", "", *BASE_COLUMNS, "km", "z"),
        ),
        make_manifest(5, 0),
        make_manifest(6, 3, cabecalho="", **dict.fromkeys(MANIFEST_METRICS)),
    ]
    dirty_rows = [
        _inject_edge_cases(rng, base_row(100 + i), BASE_COLUMNS, 0.08)
        for i in range(400)
    ]
    dirty_rows = [_add_format_noise(rng, row, BASE_COLUMNS, 0.02) for row in dirty_rows]
    batches = {
        1: [base_row(i) for i in range(120)],
        2: [
            *dirty_rows,
            *dirty_rows[:15],
            base_row(3),
            *[base_row(3, entradas_ausentes=None)] * 150,
        ],
        3: [base_row(i, **dict.fromkeys(missing_columns)) for i in range(20)],
        4: [base_row(i, **MISSING_CLASS_OVERRIDES, data_inversa="") for i in range(20)],
        99: [base_row(7000)],
    }
    rows = [
        row | {"lote": batch_id} for batch_id, batch in batches.items() for row in batch
    ]
    return add_line_numbers(rows, "linha"), manifests
