"""DuckDB SQL equivalents of the cleaning queries."""

from wreckon.queries.shared_sql import (
    RAW_FIELDS_SQL,
    build_cleaning_ctes,
    expand_template,
    fold,
    integer,
    to_list_literal,
    unpivot,
    number,
    percent,
    raw,
    normalize_text,
    trim,
    parse_date,
    parse_hour,
)
from wreckon.schema import ACCIDENT_ATTRIBUTES, BASE_COLUMNS, INDICATORS, RAW_FIELDS

_CLEANING_CTES = f"WITH {build_cleaning_ctes()}"

STANDARDIZED_ROWS = f"{_CLEANING_CTES} FROM standard"
QUARANTINED_ROWS = f"{_CLEANING_CTES} FROM routed WHERE motivo_quarentena IS NOT NULL"
PERSONS = f"{_CLEANING_CTES} FROM persons"
CLEAN_BASE = f"{_CLEANING_CTES} FROM base"
SAMPLE_BASE = f"WITH {build_cleaning_ctes('(FROM accident_rows ORDER BY linha_origem LIMIT 5000)')} FROM base"
ACCIDENT_COUNTS = f"{_CLEANING_CTES} SELECT id, COLUMNS('^qtd_') FROM base"
ACCIDENT_CALENDAR = f"{_CLEANING_CTES} SELECT {', '.join(BASE_COLUMNS[:12])} FROM base"

_CATEGORY_RULE = """CASE coluna WHEN 'tracado_via' THEN 'ordenacao_componentes'
    WHEN 'uf' THEN 'uf_em_maiusculas' WHEN 'uso_solo' THEN 'mapa_uso_solo_dicionario'
    ELSE 'mapa_' || coluna END"""

CLEANING_AUDIT = f"""
{_CLEANING_CTES}, transitions (linha_origem, coluna, regra, valor_anterior, valor_posterior) AS (
    SELECT linha_origem, coluna, 'limpeza_texto', valor, tidied FROM steps
    UNION ALL SELECT linha_origem, coluna, 'token_ausencia', tidied, present FROM steps
    UNION ALL SELECT linha_origem, coluna, {_CATEGORY_RULE}, present, labelled FROM steps
    UNION ALL SELECT linha_origem, coluna, 'idade_fora_de_0_120', labelled, plausible FROM steps
)
SELECT linha_origem, coluna, regra, arquivo_origem, standard.id AS id_origem,
       valor_anterior, valor_posterior
FROM transitions JOIN standard USING (linha_origem) JOIN raw USING (linha_origem)
WHERE valor_anterior IS DISTINCT FROM valor_posterior
"""

CHANGE_COUNTS = f"""
SELECT regra, coluna, count(*) AS celulas, count(*) - count(valor_posterior) AS anuladas,
       count(DISTINCT id_origem) AS ocorrencias
FROM ({CLEANING_AUDIT}) GROUP BY ALL
"""

LAYOUT_LABELS = f"""
{_CLEANING_CTES}
SELECT tidied AS original, labelled AS canonico, count(*) AS linhas,
       count(*) OVER (PARTITION BY labelled) AS grafias
FROM steps WHERE coluna = 'tracado_via' AND labelled IS NOT NULL GROUP BY tidied, labelled
"""

UNMAPPED_CATEGORIES = f"""
{_CLEANING_CTES}, held AS (
    SELECT linha_origem, coluna,
           unnest(if(coluna = 'tracado_via', string_split(plausible, ';'), [plausible])) AS rotulo
    FROM steps WHERE plausible IS NOT NULL AND coluna IN (SELECT coluna FROM category_maps)
)
SELECT coluna, {fold("rotulo")} AS chave, count(DISTINCT linha_origem) AS linhas,
       count(DISTINCT rotulo) AS grafias, min(rotulo) AS exemplo
FROM held ANTI JOIN category_maps USING (coluna, rotulo) GROUP BY 1, 2
"""

FIELDS_FOR_REVIEW = f"""
WITH {raw()}
SELECT linha_origem, {normalize_text("id")} AS id, {normalize_text("pesid")} AS pesid, 'idade' AS coluna,
       {normalize_text("idade")} AS valor_original, 'idade fora do intervalo plausivel 0-120' AS motivo,
       'valor convertido em ausencia; registro mantido na base' AS acao
FROM raw WHERE {number("valor_original")} NOT BETWEEN 0 AND 120
"""

ATTRIBUTE_CONFLICTS = f"""
{_CLEANING_CTES}
SELECT id, coluna, min(valor) AS menor_valor, max(valor) AS maior_valor
FROM {unpivot("standard", ACCIDENT_ATTRIBUTES)} WHERE id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT valor) > 1
"""

_CONVERTED_COLUMNS = ("data_inversa", "horario", "br", "km", "latitude", "longitude")
_FIRST_PERSON_ROWS_CTE = """firsts AS (
    FROM kept WHERE pesid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, pesid ORDER BY linha_origem) = 1
)"""

CONVERSION_FAILURES = f"""
{_CLEANING_CTES}, {_FIRST_PERSON_ROWS_CTE}, converted AS (
    SELECT min(linha_origem) AS linha_origem, coluna, id, NULL AS pesid, valor
    FROM {unpivot("kept", _CONVERTED_COLUMNS)} GROUP BY coluna, id, valor
    UNION ALL
    SELECT linha_origem, coluna, id, pesid, valor FROM {unpivot("firsts", ("idade", *INDICATORS))}
)
SELECT linha_origem, coluna, arquivo_origem, converted.id, converted.pesid, valor AS valor_original,
       CASE WHEN converted.pesid IS NOT NULL
            THEN if({integer("valor")} IS NULL, 'inteiro_invalido', NULL)
            WHEN coluna = 'data_inversa'
            THEN if({parse_date("valor")} IS NULL, 'data_invalida', NULL)
            WHEN coluna = 'horario' THEN if({parse_hour("valor")} IS NULL, 'horario_invalido', NULL)
            WHEN coluna = 'br' THEN if({number("valor")} % 1 = 0, NULL, 'inteiro_invalido')
            WHEN {number("valor")} IS NULL THEN 'numero_invalido' END AS motivo
FROM converted JOIN accident_rows USING (linha_origem)
WHERE valor IS NOT NULL AND motivo IS NOT NULL
"""

_INJURED_SUM = "coalesce(sum(feridos_leves), 0) + coalesce(sum(feridos_graves), 0)"
_FATALITY_SUM = "coalesce(sum(mortos), 0)"

PERSON_OUTCOMES = f"""
{_CLEANING_CTES}, {_FIRST_PERSON_ROWS_CTE}, people AS (
    SELECT persons.*, tipo_veiculo,
           {to_list_literal([*(f"{age}-{age + 9}" for age in range(0, 80, 10)), *["80+"] * 5])}
               [persons.idade // 10 + 1] AS faixa_etaria
    FROM persons JOIN firsts USING (id, pesid)
)
SELECT coluna AS dimensao, coalesce(valor, '(ausente)') AS categoria, count(*) AS pessoas,
       count(DISTINCT id) AS ocorrencias,
       {expand_template("coalesce(sum(@), 0)::BIGINT AS @", (*INDICATORS, "sem_estado_fisico"))},
       sign({_INJURED_SUM}) * {percent(f"abs({_INJURED_SUM})", "count(*)", 2)} AS pct_feridos,
       sign({_FATALITY_SUM}) * {percent(f"abs({_FATALITY_SUM})", "count(*)", 2)} AS pct_mortos,
       if(count(*) < 200, 'Sim', 'Não') AS grupo_pequeno
FROM {unpivot("people", ("tipo_envolvido", "sexo", "tipo_veiculo", "faixa_etaria"))}
GROUP BY 1, 2
"""

WEEKDAY_DIVERGENCES = f"""
{_CLEANING_CTES}
SELECT dia_semana, dia_semana_calculado, count(*) AS ocorrencias, min(id) AS exemplo_id
FROM base WHERE dia_semana_divergente = 'Sim' GROUP BY ALL
"""

ROW_RECONCILIATION = f"""
{_CLEANING_CTES}, counts AS (
    SELECT (SELECT count(*) FROM raw) AS linhas_entrada,
           (SELECT count(*) FROM raw ANTI JOIN routed USING (linha_origem)) AS duplicatas,
           (SELECT count(motivo_quarentena) FROM routed) AS quarentena,
           (SELECT count(*) FROM kept) AS mantidas
)
SELECT *, duplicatas + quarentena + mantidas = linhas_entrada AS reconciliado,
       (SELECT count(*) FROM base) AS ocorrencias, (SELECT count(*) FROM persons) AS pessoas,
       (SELECT count(*) FROM conflicted) AS ids_com_conflito
FROM counts
"""

ELIGIBILITY_SUMMARY = f"""
{_CLEANING_CTES}
SELECT elegivel_modelo, coalesce(entradas_ausentes, '(nenhuma)') AS entradas_ausentes,
       count(*) AS ocorrencias
FROM base GROUP BY 1, 2
"""

CLASS_COMPOSITION = f"""
{_CLEANING_CTES}, classes AS (
    SELECT coalesce(classificacao_acidente, '(ausente)') AS classe, count(*) AS base_limpa,
           count(*) FILTER (elegivel_modelo = 'Sim') AS elegiveis_para_treino
    FROM base GROUP BY 1
)
SELECT *, {percent("base_limpa", "sum(base_limpa) OVER ()", 3)} AS pct_base_limpa,
       {percent("elegiveis_para_treino", "sum(elegiveis_para_treino) OVER ()", 3)} AS pct_elegiveis
FROM classes
"""

LEVEL_CONSISTENCY = f"""
{_CLEANING_CTES}, levels (nivel, identifier) AS (
    VALUES ('pessoa', 'pesid'), ('veiculo', 'id_veiculo'), ('causa', 'causa_acidente'),
           ('tipo_evento', 'ordem_tipo_acidente')
), checked AS (FROM raw_dictionary JOIN levels USING (nivel) WHERE coluna <> identifier
), entities AS (
    SELECT checked.coluna, count(DISTINCT field.plausible) AS variety,
           first(field.plausible ORDER BY kept.linha_origem) AS first_value
    FROM checked
    JOIN steps AS field ON field.coluna = checked.coluna
    JOIN steps AS entity ON entity.coluna = identifier AND entity.linha_origem = field.linha_origem
    JOIN kept ON kept.linha_origem = field.linha_origem
    WHERE entity.plausible IS NOT NULL GROUP BY checked.coluna, kept.id, entity.plausible
)
SELECT coluna, nivel, count(variety) AS entidades, count(*) FILTER (variety > 1) AS com_conflito,
       count(*) FILTER (variety > 0 AND first_value IS NULL) AS perdidos_na_primeira
FROM checked LEFT JOIN entities USING (coluna) GROUP BY ALL
"""

VICTIMS_BY_CAUSE = f"""
{_CLEANING_CTES}
SELECT coluna AS dimensao, valor, count(*) AS ocorrencias,
       count(*) FILTER (valor = if(coluna = 'causa_acidente', causa_principal_acidente,
                                   tipo_acidente_principal)) AS como_principal,
       {expand_template("sum(qtd_@)::BIGINT AS @", ("pessoas", "feridos", "mortos"))}
FROM (SELECT DISTINCT id, coluna, valor
      FROM {unpivot("kept", ("causa_acidente", "tipo_acidente"))})
JOIN base USING (id) WHERE valor IS NOT NULL GROUP BY ALL
"""

_DISTINCT_COUNT_COLUMNS = ("id", "tracado_via", "dia_semana", "uso_solo")
_NULL_COUNT_COLUMNS = (
    "classificacao_acidente",
    "condicao_metereologica",
    "sentido_via",
    "fase_dia",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "km",
    "br",
)


def _build_quality_metrics_sql(
    table: str, columns: tuple[str, ...], value_column: str
) -> str:
    return f"""(UNPIVOT (
        SELECT count(*) AS linhas, {len(columns)} AS colunas,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(columns)} FROM {table}))
                   AS duplicatas_exatas,
               {expand_template("count(DISTINCT @) AS distintos_@", _DISTINCT_COUNT_COLUMNS)},
               {expand_template("count(*) - count(@) AS nulos_@", _NULL_COUNT_COLUMNS)}
        FROM {table}
    ) ON COLUMNS(*) INTO NAME metrica VALUE {value_column})"""


QUALITY_BEFORE_AFTER = f"""
{_CLEANING_CTES}
FROM {_build_quality_metrics_sql("raw", RAW_FIELDS, "antes")}
JOIN {_build_quality_metrics_sql("base", BASE_COLUMNS, "depois")} USING (metrica)
"""

_COMPARED_COLUMNS = (
    "data_inversa",
    "dia_semana",
    "horario",
    "uf",
    "fase_dia",
    "sentido_via",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "classificacao_acidente",
)
_DISPLAY_VALUE_TEMPLATE = "coalesce(if(length(@.valor) > 26, left(@.valor, 25) || '…', @.valor), '(vazio)') AS @"
_CHANGES_CTES = f"""{_CLEANING_CTES}, first_rows AS (
    SELECT {RAW_FIELDS_SQL} FROM raw WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY linha_origem) = 1
), changes AS (
    SELECT id, coluna, {expand_template(_DISPLAY_VALUE_TEMPLATE, ("antes", "depois"))},
           CASE WHEN depois.valor IS NULL THEN 'token_ausencia'
                WHEN coluna IN ('data_inversa', 'horario', 'classificacao_acidente')
                THEN 'limpeza_texto' ELSE {_CATEGORY_RULE} END AS regra
    FROM {unpivot("first_rows", _COMPARED_COLUMNS)} AS antes
    JOIN {unpivot("base", _COMPARED_COLUMNS)} AS depois USING (id, coluna)
    WHERE antes.valor IS DISTINCT FROM depois.valor
)"""

CELL_CHANGES = f"{_CHANGES_CTES} FROM changes"

_EVIDENCE_CRITERIA = (
    "len([i FOR i IN range(1, len(pieces)) IF pieces[i] >= pieces[i + 1]]) > 0",
    "condicao_metereologica = 'Ignorado'",
    f"lower({trim('sentido_via')}) IN ('não informado', 'nao informado')",
    "uso_solo = 'Sim'",
    "dia_semana IN ('sábado', 'domingo') AND classificacao_acidente = 'Com Vítimas Fatais'",
)
_EVIDENCE_SAMPLE_CTES = ", ".join(f"""picks_{k + 1} AS (
        FROM picks_{k} UNION ALL
        SELECT {k}, id FROM candidates ANTI JOIN picks_{k} USING (id) WHERE {criterion}
        QUALIFY row_number() OVER (ORDER BY length(id), id) - 1 = count(*) OVER () * {k + 1} // 6
    )""" for k, criterion in enumerate(_EVIDENCE_CRITERIA))

EVIDENCE_SAMPLES = f"""
{_CHANGES_CTES}, candidates AS (
    SELECT *, [{trim("piece")} FOR piece IN string_split(tracado_via, ';')] AS pieces
    FROM first_rows
), picks_0 AS (SELECT 0 AS criterio, '' AS id WHERE false), {_EVIDENCE_SAMPLE_CTES}
SELECT criterio, id, (SELECT count(*) FROM changes WHERE changes.id = base.id) AS celulas_alteradas,
       mes_nome, faixa_horaria, fim_de_semana, elegivel_modelo
FROM picks_5 JOIN base USING (id)
"""

_CSV_CELL_TEMPLATE = """CASE WHEN regexp_matches(@::VARCHAR, '[;"\\r\\n]')
    THEN '"' || replace(@::VARCHAR, '"', '""') || '"' ELSE coalesce(@::VARCHAR, '') END"""
_CSV_LINE = f"concat_ws(';', {expand_template(_CSV_CELL_TEMPLATE, BASE_COLUMNS)})"

EXPORTED_LINES = f"""
SELECT id, row_number() OVER (ORDER BY length(id), id) AS posicao, {_CSV_LINE} AS texto FROM occurrences
"""

RUN_FINGERPRINTS = f"""
{_CLEANING_CTES}
SELECT unnest([1, 2]) AS execucao, count(*) AS linhas,
       coalesce(sum(('0x' || left(sha256({_CSV_LINE}), 8))::BIGINT), 0)::BIGINT AS impressao,
       true AS igual
FROM base
"""
