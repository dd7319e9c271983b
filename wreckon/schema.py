"""Column names and labels of the accident data.

Names and labels are in Portuguese, as in the source data, and are matched verbatim.
"""

# Raw fields in file order. The grain is one row per person, cause and event type.
RAW_FIELDS = (
    "id",
    "pesid",
    "data_inversa",
    "dia_semana",
    "horario",
    "uf",
    "br",
    "km",
    "municipio",
    "causa_principal",
    "causa_acidente",
    "ordem_tipo_acidente",
    "tipo_acidente",
    "classificacao_acidente",
    "fase_dia",
    "sentido_via",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "id_veiculo",
    "tipo_veiculo",
    "marca",
    "ano_fabricacao_veiculo",
    "tipo_envolvido",
    "estado_fisico",
    "idade",
    "sexo",
    "ilesos",
    "feridos_leves",
    "feridos_graves",
    "mortos",
    "latitude",
    "longitude",
    "regional",
    "delegacia",
    "uop",
)

# Accident-level fields, which must be consistent across all raw rows of an accident.
ACCIDENT_ATTRIBUTES = (
    "data_inversa",
    "dia_semana",
    "horario",
    "uf",
    "br",
    "km",
    "municipio",
    "classificacao_acidente",
    "fase_dia",
    "sentido_via",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "latitude",
    "longitude",
    "regional",
    "delegacia",
    "uop",
)

# Per-person 0/1 outcome indicators: uninjured, minor injury, serious injury, fatality.
INDICATORS = ("ilesos", "feridos_leves", "feridos_graves", "mortos")

# Columns of the cleaned base table in export order. The grain is one row per accident.
BASE_COLUMNS = (
    "id",
    "data_inversa",
    "horario",
    "dia_semana",
    "dia_semana_calculado",
    "dia_semana_divergente",
    "ano",
    "mes",
    "mes_nome",
    "hora",
    "faixa_horaria",
    "fim_de_semana",
    "uf",
    "br",
    "km",
    "municipio",
    "fase_dia",
    "sentido_via",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "classificacao_acidente",
    "qtd_pessoas",
    "qtd_ilesos",
    "qtd_feridos_leves",
    "qtd_feridos_graves",
    "qtd_feridos",
    "qtd_mortos",
    "qtd_estado_fisico_nao_informado",
    "qtd_veiculos",
    "qtd_causas_distintas",
    "qtd_tipos_distintos",
    "causa_principal_acidente",
    "tipo_acidente_principal",
    "latitude",
    "longitude",
    "regional",
    "delegacia",
    "uop",
    "alvo_ausente",
    "elegivel_modelo",
    "motivo_inelegibilidade",
    "entradas_ausentes",
)

# Strings treated as null in any raw field.
NULL_MARKERS = ("", "NA", "na", "N/A", "(null)", "NULL", "null")

# Severity classes from least to most severe, keyed by the name of their count column.
CLASS_COLUMN = "classificacao_acidente"
NO_VICTIMS = "Sem Vítimas"
INJURED = "Com Vítimas Feridas"
FATAL = "Com Vítimas Fatais"
CLASSES = {"sem_vitimas": NO_VICTIMS, "feridas": INJURED, "fatais": FATAL}

# Labels in display order. Each time band spans six hours, starting at midnight.
WEEKDAYS = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)
WEEKEND = WEEKDAYS[5:]
MONTHS = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
TIME_BANDS = ("Madrugada", "Manhã", "Tarde", "Noite")
DAY_PHASES = ("Amanhecer", "Pleno Dia", "Anoitecer", "Plena Noite")

YES, NO = "Sim", "Não"
MISSING = "(ausente)"


def build_string_ddl(columns: tuple[str, ...]) -> str:
    """Build a DDL schema that declares each column as ``STRING``."""
    return ", ".join(f"{column} STRING" for column in columns)


RAW_ROWS_DDL = f"linha_origem BIGINT, arquivo_origem STRING, recebido_em TIMESTAMP, {build_string_ddl(RAW_FIELDS)}"
BASE_CELLS_DDL = build_string_ddl(BASE_COLUMNS)
DRAFTS_DDL = f"linha BIGINT, lote BIGINT, {BASE_CELLS_DDL}"
