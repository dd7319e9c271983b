"""DuckDB batch queries for the expected results of pipeline runs, merges and streaming jobs."""

from wreckon.queries.analysis_sql import SEVERITY_COMPOSITION, VICTIM_SUMS
from wreckon.queries.cleaning_sql import CLEAN_BASE, ROW_RECONCILIATION
from wreckon.queries.diagnosis_sql import COLUMN_PROFILE, RAW_CELLS_CTES
from wreckon.queries.ingestion_sql import LOADED_ROWS
from wreckon.queries.shared_sql import (
    CLASS_COUNTS,
    EXAMPLES_CTE,
    RAW_FIELDS_SQL,
    nullify_markers,
    category,
    build_cleaning_ctes,
    expand_template,
    unpivot,
    normalize_text,
    parse_date,
)
from wreckon.queries.validation_sql import DRAFTS_AUDIT_CTES, gate

_CLEANING_METRICS = ("duplicatas", "quarentena", "mantidas", "ocorrencias", "pessoas")

STAGE_METRICS = f"""
WITH accident_rows AS MATERIALIZED ({LOADED_ROWS}),
occurrences AS MATERIALIZED (SELECT COLUMNS(*)::VARCHAR FROM ({CLEAN_BASE})),
account AS ({ROW_RECONCILIATION}),
verdict AS MATERIALIZED ({gate("occurrences")}),
{EXAMPLES_CTE},
sides AS (
    SELECT sum(round(size / 5))::BIGINT AS teste, sum(size)::BIGINT - teste AS treino
    FROM (SELECT count(*) AS size FROM examples GROUP BY classe) HAVING count(*) >= 2
), gated AS (
    SELECT 'analise', 'grupos', count(*) FROM ({SEVERITY_COMPOSITION})
    UNION ALL SELECT 'treino', coluna, valor FROM {unpivot("sides", ("treino", "teste"))}
)
SELECT 'ingestao' AS etapa, 'linhas' AS metrica, count(*) AS valor FROM accident_rows
UNION ALL SELECT 'diagnostico', 'nulos', sum(nulos)::BIGINT FROM ({COLUMN_PROFILE})
UNION ALL SELECT 'limpeza', coluna, valor FROM {unpivot("account", _CLEANING_METRICS)}
UNION ALL SELECT 'validacao', coluna, valor FROM {unpivot("verdict", ("criticas", "avisos"))}
UNION ALL FROM gated WHERE (SELECT liberada FROM verdict)
"""

_EARLY_ROWS = (
    "(FROM accident_rows WHERE recebido_em < TIMESTAMPTZ '2025-07-01 00:00:00+00')"
)

LATE_DELIVERY_CHANGES = f"""
WITH earlier AS (WITH {build_cleaning_ctes(_EARLY_ROWS)} FROM base), later AS (WITH {build_cleaning_ctes()} FROM base)
SELECT coalesce(earlier.id, later.id) AS id,
       CASE WHEN earlier.id IS NULL THEN 'inserida' WHEN later.id IS NULL THEN 'removida'
            WHEN earlier IS DISTINCT FROM later THEN 'atualizada' ELSE 'inalterada' END AS acao,
       {expand_template("earlier.qtd_@ AS @_antes, later.qtd_@ AS @_depois", ("pessoas", "mortos"))}
FROM earlier FULL JOIN later ON earlier.id = later.id
"""

REVISION_CHANGES = f"""
WITH versions AS (
    FROM (SELECT *, {normalize_text(nullify_markers("id"))} AS revised FROM accident_revisions)
    WHERE revised IS NOT NULL QUALIFY recebido_em = max(recebido_em) OVER (PARTITION BY revised)
), later AS (WITH {build_cleaning_ctes("versions")} FROM base), {build_cleaning_ctes()}
SELECT revised AS id,
       CASE WHEN later.id IS NULL THEN if(base.id IS NULL, 'retida', 'removida')
            WHEN revised IN (FROM conflicted) THEN 'liberada' WHEN base.id IS NULL THEN 'inserida'
            WHEN base IS DISTINCT FROM later THEN 'atualizada' ELSE 'inalterada' END AS acao,
       later.classificacao_acidente, later.qtd_pessoas, later.qtd_feridos, later.qtd_mortos
FROM (SELECT DISTINCT revised FROM versions)
LEFT JOIN base ON base.id = revised LEFT JOIN later ON later.id = revised
"""

DISTINCT_STANDARDIZED_ROWS = (
    f"WITH {build_cleaning_ctes()} SELECT {RAW_FIELDS_SQL} FROM routed"
)

DELIVERY_PROFILE = f"""
WITH {RAW_CELLS_CTES}
SELECT arquivo_origem, coluna, count(*) AS linhas, count(*) - count(valor) AS nulos,
       count(*) FILTER (malformed) AS formato_invalido,
       count(*) FILTER (trimmed <> valor) AS com_espaco_nas_bordas
FROM cells WHERE linha_origem IS NOT NULL GROUP BY ALL
"""

CURRENT_ACCIDENTS = f"""
WITH {build_cleaning_ctes()}
SELECT id, 'mantida' AS situacao, classificacao_acidente, qtd_pessoas, qtd_feridos, qtd_mortos,
       qtd_veiculos
FROM base UNION ALL BY NAME SELECT id, 'quarentena' AS situacao FROM conflicted
"""

DAILY_SEVERITY = f"""
SELECT {parse_date("data_inversa")} AS dia, {category("uf")} AS uf, count(*) AS acidentes,
       {CLASS_COUNTS}, {VICTIM_SUMS}
FROM occurrences WHERE dia IS NOT NULL GROUP BY 1, 2
"""

VIOLATIONS_PER_EXPORT = f"""
{DRAFTS_AUDIT_CTES}
SELECT lote, regra, severidade, count(*) AS violacoes, min(linha) AS primeira_linha
FROM offences JOIN catalog USING (regra) JOIN literal USING (linha)
WHERE NOT tolerated AND regra NOT IN ('E007', 'E008') GROUP BY ALL
"""
