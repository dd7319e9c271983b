"""DuckDB SQL equivalents of the diagnosis queries."""

from wreckon.queries.shared_sql import (
    RAW_FIELDS_SQL,
    divide_half_up,
    integer,
    to_list_literal,
    unpivot,
    percent,
    raw,
    trim,
)
from wreckon.schema import ACCIDENT_ATTRIBUTES, INDICATORS, RAW_FIELDS

RAW_CELLS_CTES = f"""{raw()}, shapes AS (
    SELECT coluna, valor, {trim("valor")} AS trimmed,
           NOT regexp_full_match(trimmed, padrao) AS malformed
    FROM (SELECT DISTINCT coluna, valor FROM {unpivot("raw", RAW_FIELDS)})
    JOIN raw_dictionary USING (coluna)
), cells AS (
    FROM raw_dictionary LEFT JOIN {unpivot("raw", RAW_FIELDS)} USING (coluna)
    LEFT JOIN shapes USING (coluna, valor)
)"""

COLUMN_PROFILE = f"""
WITH {RAW_CELLS_CTES}
SELECT coluna, nivel, count(valor) AS nao_nulos, count(linha_origem) - count(valor) AS nulos,
       coalesce({percent("nulos", "count(linha_origem)", 4)}, 0) AS pct_nulos,
       if(categorica, count(DISTINCT valor) + (nulos > 0)::INT, NULL) AS valores_distintos,
       count(*) FILTER (malformed) AS formato_invalido,
       count(*) FILTER (trimmed <> valor) AS com_espaco_nas_bordas,
       count(*) FILTER (valor IN ('Não Informado', 'Não Informada', 'Ignorado', 'Inválido'))
           AS tokens_de_ausencia
FROM cells GROUP BY coluna, nivel, categorica
"""

_VALUE_COUNTS_CTES = f"""{RAW_CELLS_CTES}, counts AS (
    SELECT coluna, coalesce(valor, '<AUSENTE>') AS valor, count(*) AS frequencia,
           min(linha_origem) AS first_line
    FROM cells WHERE categorica AND linha_origem IS NOT NULL GROUP BY 1, 2
)"""

CATEGORY_FREQUENCIES = f"""
WITH {_VALUE_COUNTS_CTES}
SELECT coluna, valor, frequencia, {percent("frequencia", "(SELECT count(*) FROM raw)", 4)} AS pct
FROM counts
"""

TOP_CATEGORIES = f"""
WITH {_VALUE_COUNTS_CTES}
SELECT coluna, row_number() OVER (PARTITION BY coluna ORDER BY frequencia DESC, first_line)
           AS posicao,
       valor, frequencia, count(*) OVER (PARTITION BY coluna) AS distintos
FROM counts QUALIFY posicao <= 10
"""

GRAIN = f"""
WITH {raw()}
SELECT count(*) AS linhas, count(DISTINCT id) AS ids_distintos,
       count(DISTINCT [id, pesid]) AS pares_distintos,
       count(DISTINCT [id, pesid, causa_acidente, ordem_tipo_acidente]) AS combinacoes_distintas,
       {divide_half_up("linhas", "ids_distintos", 3)} AS linhas_por_ocorrencia
FROM raw
"""

FORMAT_FAILURES = f"""
WITH {RAW_CELLS_CTES}
SELECT coluna, row_number() OVER (PARTITION BY coluna ORDER BY linha_origem) AS ordem,
       linha_origem, trimmed AS valor, count(*) OVER (PARTITION BY coluna) AS falhas
FROM cells WHERE malformed QUALIFY ordem <= 5
"""

DATES_AND_AGES = rf"""
WITH {raw()}
SELECT count(*) FILTER (regexp_full_match(day, '\d\d\d\d-\d\d-\d\d')) AS formato_iso,
       count(*) FILTER (regexp_full_match(day, '\d\d/\d\d/\d\d\d\d')) AS formato_br,
       count(day) - formato_iso - formato_br AS outros,
       min(day) AS minima_texto, max(day) AS maxima_texto,
       count(*) FILTER (age = -1) AS idade_menos_um,
       count(*) FILTER (age < -1) AS idade_outra_negativa
FROM (SELECT {trim("data_inversa")} AS day, {integer("idade")} AS age FROM raw)
"""

KEY_CONFLICTS = f"""
WITH {raw()}, groups AS (
    SELECT coluna, id, count(DISTINCT valor) > 1 AS in_conflict
    FROM {unpivot("raw", ACCIDENT_ATTRIBUTES)} GROUP BY ALL
)
SELECT coluna, count(in_conflict) AS grupos, count(*) FILTER (in_conflict) AS grupos_com_conflito,
       coalesce(list(id ORDER BY id) FILTER (in_conflict AND id IS NOT NULL), [])[1:5]
           AS exemplos_id
FROM (SELECT unnest({to_list_literal(ACCIDENT_ATTRIBUTES)}) AS coluna) LEFT JOIN groups USING (coluna)
GROUP BY coluna
"""

EXACT_DUPLICATES = f"""
WITH {raw()}
SELECT min(linha_origem) AS primeira_linha, max(linha_origem) AS ultima_linha, id,
       count(*) AS copias, count(*) - 1 AS excedentes
FROM raw GROUP BY {RAW_FIELDS_SQL} HAVING count(*) > 1
"""

_PERSON_ROWS_CTES = f"""{raw()}, person_rows AS (
    SELECT *, row_number() OVER (PARTITION BY id, pesid ORDER BY linha_origem) = 1 AS is_first,
           {trim("mortos")} = '1' AS marks_death
    FROM raw
)"""

VICTIM_SUM_INFLATION = f"""
WITH {_PERSON_ROWS_CTES}
SELECT coluna AS medida, coalesce(sum({integer("valor")}), 0)::BIGINT AS soma_ingenua,
       coalesce(sum({integer("valor")}) FILTER (is_first), 0)::BIGINT AS soma_por_pessoa,
       count(*) FILTER (is_first) AS pares, soma_ingenua / nullif(soma_por_pessoa, 0) AS fator
FROM (SELECT unnest({to_list_literal(INDICATORS)}) AS coluna)
LEFT JOIN {unpivot("person_rows", INDICATORS)} USING (coluna)
GROUP BY coluna
"""

FAN_OUT = f"""
WITH {_PERSON_ROWS_CTES}
SELECT id, count(*) AS linhas_brutas, count(*) FILTER (is_first) AS pessoas_distintas,
       count(DISTINCT causa_acidente) AS causas_distintas,
       count(DISTINCT tipo_acidente) AS tipos_distintos,
       count(*) FILTER (marks_death) AS mortos_somando_linhas,
       count(*) FILTER (marks_death AND is_first) AS mortos_por_pessoa_distinta
FROM person_rows WHERE id IS NOT NULL GROUP BY id
"""

MOST_INFLATED_ACCIDENT = f"""
SELECT id, linhas_brutas, mortos_somando_linhas, mortos_por_pessoa_distinta,
       mortos_somando_linhas - mortos_por_pessoa_distinta AS ganho
FROM ({FAN_OUT}) WHERE linhas_brutas BETWEEN 4 AND 8
ORDER BY if(max(ganho) OVER () > 0, ganho, linhas_brutas) DESC, id LIMIT 1
"""
