"""Helpers for building valid test rows and writing them as tables. All accidents are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wreckon.config import DEFAULT_FOLDER
from wreckon.schema import (
    BASE_COLUMNS,
    TIME_BANDS,
    FATAL,
    INJURED,
    MONTHS,
    NO_VICTIMS,
    RAW_FIELDS,
    WEEKDAYS,
)

TEXT = pa.string()
BIGINT = pa.int64()
INT = pa.int32()
FLAG = pa.bool_()
TEXT_LIST = pa.list_(TEXT)
MANIFEST_METRICS = (
    "linhas_entrada",
    "duplicatas_removidas",
    "linhas_quarentena",
    "linhas_mantidas",
    "ocorrencias_declaradas",
    "ids_brutos",
    "mortos_por_linha",
    "mortos_por_pessoa",
)
_RAW_SCHEMA = {
    "linha_origem": BIGINT,
    "arquivo_origem": TEXT,
    "recebido_em": pa.timestamp("us", "UTC"),
    **dict.fromkeys(RAW_FIELDS, TEXT),
}
DATA_SCHEMAS = {
    "accident_rows": _RAW_SCHEMA,
    "accident_revisions": _RAW_SCHEMA,
    "accident_file_lines": {
        "linha_origem": BIGINT,
        "arquivo": TEXT,
        "conteudo": pa.binary(),
    },
    "occurrences": dict.fromkeys(BASE_COLUMNS, TEXT),
    "occurrence_drafts": {
        "linha": BIGINT,
        "lote": BIGINT,
        **dict.fromkeys(BASE_COLUMNS, TEXT),
    },
    "draft_manifests": {
        "lote": BIGINT,
        "cabecalho": TEXT,
        "reconciliar": FLAG,
        **dict.fromkeys(MANIFEST_METRICS, BIGINT),
    },
}
CONFIG_SCHEMAS = {
    "raw_dictionary": {
        "coluna": TEXT,
        "posicao": INT,
        "nivel": TEXT,
        "categorica": FLAG,
        "padrao": TEXT,
        "tokens_ausencia": TEXT_LIST,
        "grafias": TEXT_LIST,
    },
    "category_maps": {"coluna": TEXT, "chave": TEXT, "rotulo": TEXT},
    "contract_columns": {
        "coluna": TEXT,
        "posicao": INT,
        "tipo": TEXT,
        "papel": TEXT,
        "nulo_permitido": FLAG,
        "severidade": TEXT,
        "padrao": TEXT,
        "minimo": pa.float64(),
        "maximo": pa.float64(),
        "dominio": TEXT_LIST,
        "ordem_entrada": INT,
    },
    "contract_rules": {"regra": TEXT, "severidade": TEXT, "colunas": TEXT_LIST},
}

_LOCATION_DEFAULTS = {
    "uf": "MG",
    "br": "381",
    "km": "12,5",
    "municipio": "VILA TESTE",
    "sentido_via": "Crescente",
    "condicao_metereologica": "Céu Claro",
    "tipo_pista": "Simples",
    "tracado_via": "Reta",
    "latitude": "-19,50000000",
    "longitude": "-43,25000000",
    "regional": "REG-MG",
    "delegacia": "DIST1-MG",
    "uop": "POSTO1-DIST1-MG",
}


def make_raw_row(**overrides) -> dict:
    """Build a valid raw row for one driver with minor injuries."""
    return (
        {
            "arquivo_origem": "janeiro.csv",
            "recebido_em": datetime(2025, 2, 5, tzinfo=UTC),
            "id": "100",
            "pesid": "1",
            "data_inversa": "2025-01-04",
            "dia_semana": "sábado",
            "horario": "23:40:00",
            "causa_principal": "Sim",
            "causa_acidente": "Sono",
            "ordem_tipo_acidente": "1",
            "tipo_acidente": "Capotamento",
            "classificacao_acidente": INJURED,
            "fase_dia": "Plena Noite",
            "uso_solo": "Não",
            "id_veiculo": "7",
            "tipo_veiculo": "Picape",
            "marca": "ABC/XYZ",
            "ano_fabricacao_veiculo": "2019",
            "tipo_envolvido": "Motorista",
            "estado_fisico": "Ferimento Leve",
            "idade": "30",
            "sexo": "Mulher",
            "ilesos": "0",
            "feridos_leves": "1",
            "feridos_graves": "0",
            "mortos": "0",
        }
        | _LOCATION_DEFAULTS
        | overrides
    )


def base_row(number: int, severity: str | None = None, **overrides) -> dict:
    """Build a base table row that passes every rule; ``number`` varies its id, time and class."""
    day = date(2025, 1, 1) + timedelta(days=number * 11 % 365)
    hour = number * 5 % 24
    severity = severity or (INJURED, NO_VICTIMS, FATAL)[number % 3]
    injuries = int(severity != NO_VICTIMS)
    fatalities = int(severity == FATAL)
    counts = {
        "pessoas": 1 + injuries + fatalities,
        "ilesos": 1,
        "feridos_leves": injuries,
        "feridos_graves": 0,
        "feridos": injuries,
        "mortos": fatalities,
        "estado_fisico_nao_informado": 0,
        "veiculos": 2,
        "causas_distintas": 1,
        "tipos_distintos": 1,
    }
    return (
        {
            "id": str(990 + number),
            "data_inversa": day.isoformat(),
            "horario": f"{hour:02d}:15:00",
            "dia_semana": WEEKDAYS[day.weekday()],
            "dia_semana_calculado": WEEKDAYS[day.weekday()],
            "dia_semana_divergente": "Não",
            "ano": "2025",
            "mes": str(day.month),
            "mes_nome": MONTHS[day.month - 1],
            "hora": str(hour),
            "faixa_horaria": TIME_BANDS[hour // 6],
            "fim_de_semana": "Sim" if day.weekday() >= 5 else "Não",
            "fase_dia": "Pleno Dia",
            "uso_solo": "Rural",
            "classificacao_acidente": severity,
            **{f"qtd_{name}": str(count) for name, count in counts.items()},
            "causa_principal_acidente": "Sono",
            "tipo_acidente_principal": "Capotamento",
            "alvo_ausente": "Não",
            "elegivel_modelo": "Sim",
            "motivo_inelegibilidade": "",
            "entradas_ausentes": "",
        }
        | _LOCATION_DEFAULTS
        | overrides
    )


MISSING_CLASS_OVERRIDES = {
    "classificacao_acidente": "",
    "alvo_ausente": "Sim",
    "elegivel_modelo": "Não",
    "motivo_inelegibilidade": "classificacao_acidente ausente",
}


def make_manifest(lote: int, size: int, columns=BASE_COLUMNS, **overrides) -> dict:
    """Build a manifest whose metrics reconcile with an export of ``size`` rows."""
    metric_values = (3 * size + 5, 2, 3, 3 * size, size, size + 1, 9, 4)
    metadata = {"lote": lote, "cabecalho": ";".join(columns), "reconciliar": True}
    return metadata | dict(zip(MANIFEST_METRICS, metric_values)) | overrides


def raw_line(row: dict, columns=RAW_FIELDS) -> str:
    """Serialize a raw row as a quoted, semicolon-delimited CSV line."""
    return ";".join(
        '"' + (row.get(name) or "").replace('"', '""') + '"' for name in columns
    )


def add_line_numbers(
    rows: list[dict], column: str = "linha_origem", start: int = 1
) -> list[dict]:
    """Return the rows with increasing, non-consecutive line numbers."""
    return [row | {column: start + 3 * i} for i, row in enumerate(rows)]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema."""
    return pa.Table.from_pylist(
        rows, pa.schema((DATA_SCHEMAS | CONFIG_SCHEMAS)[table_name])
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_dataset(output_dir: Path, **tables: list[dict]) -> str:
    """Write tables as Parquet. Omitted data tables are empty; omitted configs use the defaults."""
    for name in CONFIG_SCHEMAS:
        jsonl = Path(DEFAULT_FOLDER.removeprefix("file://"), f"{name}.jsonl").read_text(
            "utf-8"
        )
        tables.setdefault(name, [json.loads(line) for line in jsonl.splitlines()])
    for name in DATA_SCHEMAS | CONFIG_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
