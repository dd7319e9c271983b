"""DuckDB SQL equivalents of the ingestion queries."""

from wreckon.queries.shared_sql import nullify_markers, expand_template
from wreckon.schema import RAW_FIELDS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^";]*)'

_FILE_PARSING_CTES = f"""
decoded AS (
    SELECT linha_origem, arquivo,
           array_to_string(
               [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(conteudo), '..')], ''
           ) AS text,
           row_number() OVER (PARTITION BY arquivo ORDER BY linha_origem) = 1 AS is_header
    FROM accident_file_lines
), lines AS (
    SELECT *, CASE WHEN regexp_full_match(text, '{_CSV_FIELD_PATTERN}(;{_CSV_FIELD_PATTERN})*') THEN [
        if(field LIKE '"%', replace(field[2:-3], '""', '"'), left(field, -1))
        FOR field IN regexp_extract_all(text || ';', '{_CSV_FIELD_PATTERN};')
    ] ELSE [] END AS fields
    FROM decoded
), names AS (
    SELECT arquivo, place, spelled, coalesce(renames.coluna, spelled) AS name,
           renames.coluna IS NOT NULL AS renamed, count(*) OVER (PARTITION BY arquivo, name) AS uses
    FROM (SELECT arquivo, unnest(fields) AS spelled, generate_subscripts(fields, 1) AS place
          FROM lines WHERE is_header)
    LEFT JOIN (SELECT coluna, unnest(grafias) AS spelled FROM raw_dictionary) AS renames
        USING (spelled)
), headers AS (
    SELECT arquivo, len(fields) AS colunas,
           list_sort(ARRAY(SELECT DISTINCT spelled FROM names
                           WHERE arquivo = lines.arquivo AND renamed)) AS renomeadas,
           list_sort(ARRAY(SELECT coluna FROM raw_dictionary WHERE coluna NOT IN
                           (SELECT name FROM names WHERE arquivo = lines.arquivo))) AS ausentes,
           list_sort(ARRAY(SELECT DISTINCT name FROM names WHERE arquivo = lines.arquivo
                           AND name NOT IN (SELECT coluna FROM raw_dictionary))) AS extras,
           list_sort(ARRAY(SELECT DISTINCT name FROM names
                           WHERE arquivo = lines.arquivo AND uses > 1)) AS repetidas
    FROM lines WHERE is_header
), verdicts AS (SELECT *, len(ausentes) + len(repetidas) = 0 AS aceito FROM headers)"""

HEADER_FINDINGS = f"WITH {_FILE_PARSING_CTES} FROM verdicts"

_FIELD_BY_NAME_TEMPLATE = (
    nullify_markers("any_value(if(name = '@', fields[place], NULL))") + " AS @"
)

LOADED_ROWS = f"""
WITH {_FILE_PARSING_CTES}
SELECT linha_origem, arquivo, {expand_template(_FIELD_BY_NAME_TEMPLATE, RAW_FIELDS)}
FROM lines JOIN verdicts USING (arquivo) JOIN names USING (arquivo)
WHERE aceito AND NOT is_header AND len(fields) = colunas
GROUP BY linha_origem, arquivo
"""

LINE_RECONCILIATION = f"""
WITH {_FILE_PARSING_CTES}, data AS (FROM lines WHERE NOT is_header)
SELECT arquivo, count(text) AS linhas,
       count(*) FILTER (text <> '' AND aceito AND len(fields) = colunas) AS carregadas,
       count(*) FILTER (text <> '' AND aceito AND len(fields) <> colunas) AS rejeitadas,
       count(*) FILTER (text <> '' AND NOT aceito) AS recusadas,
       count(*) FILTER (text = '') AS em_branco
FROM verdicts LEFT JOIN data USING (arquivo) GROUP BY arquivo
"""

FILE_CHECKSUMS = """
SELECT arquivo, count(*) AS linhas, sum(octet_length(conteudo) + 1)::BIGINT AS tamanho_bytes,
       sha256(unhex(string_agg(hex(conteudo) || '0A', '' ORDER BY linha_origem))) AS sha256
FROM accident_file_lines GROUP BY arquivo
"""
