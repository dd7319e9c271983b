"""DuckDB reference SQL for the validation queries."""

from wreckon.queries.cleaning_sql import CLEAN_BASE
from wreckon.queries.shared_sql import (
    BASE_COLUMNS_SQL,
    components,
    expand_template,
    integer,
    to_list_literal,
    unpivot,
    number,
    percent,
    trim,
    parse_date,
    parse_hour,
)
from wreckon.schema import BASE_COLUMNS, TIME_BANDS, WEEKDAYS

_COUNT_COLUMNS = tuple(name for name in BASE_COLUMNS if name.startswith("qtd_"))
_INTEGER_COLUMNS = ("ano", "mes", "hora", "br", *_COUNT_COLUMNS)
_DECIMAL_COLUMNS = ("km", "latitude", "longitude")

_ROW_VIOLATION_CONDITIONS = {
    "E006": f"{trim('id')} = ''",
    "E007": "same_id > 1",
    "E008": "same_row > 1",
    "T201": "data_inversa <> '' AND day IS NULL",
    "T202": "year(day) <> 2025",
    "T203": "day > DATE '2026-09-12'",
    "T204": "horario <> '' AND clock IS NULL",
    "X301": "n_qtd_pessoas IS NOT NULL AND n_qtd_pessoas IS DISTINCT FROM n_qtd_ilesos + "
    "n_qtd_feridos_leves + n_qtd_feridos_graves + n_qtd_mortos + n_qtd_estado_fisico_nao_informado",
    "X302": "coalesce(n_qtd_feridos <> n_qtd_feridos_leves + n_qtd_feridos_graves, true)",
    "X303": "classificacao_acidente = 'Sem Vítimas' AND (n_qtd_feridos > 0 OR n_qtd_mortos > 0)",
    "X304": "classificacao_acidente = 'Com Vítimas Fatais' AND n_qtd_mortos < 1",
    "X305": "classificacao_acidente = 'Com Vítimas Feridas' "
    "AND (n_qtd_feridos < 1 OR n_qtd_mortos > 0)",
    "X306": "fim_de_semana <> if(dia_semana_calculado IN ('Sábado', 'Domingo'), 'Sim', 'Não')",
    "X307": "coalesce(n_ano, 0) <> year(day) OR coalesce(n_mes, 0) <> month(day)",
    "X308a": "coalesce(n_hora, -1) <> clock",
    "X308b": f"faixa_horaria <> {to_list_literal(TIME_BANDS)}[clock // 6 + 1]",
    "X309": f"dia_semana_calculado <> {to_list_literal(WEEKDAYS)}[isodow(day)]",
    "X310": "alvo_ausente <> if(classificacao_acidente = '', 'Sim', 'Não')",
    "X311": "alvo_ausente = 'Sim' AND elegivel_modelo <> 'Não'",
    "X312": "n_km < 0.1",
    "X313": "n_qtd_veiculos < 1",
    "X314": "n_latitude NOT BETWEEN -34 AND 6 OR n_longitude NOT BETWEEN -75 AND -32",
    "X316": "(elegivel_modelo = 'Não') <> (motivo_inelegibilidade <> '')",
    "M402": "elegivel_modelo NOT IN ('Sim', 'Não')",
}
_VIOLATED_RULES = ", ".join(
    f"if({condition}, '{rule_id}', NULL)"
    for rule_id, condition in _ROW_VIOLATION_CONDITIONS.items()
)


def build_audit_ctes(source: str, files: str = "(SELECT 0 AS file)") -> str:
    """Build the ``offences`` and ``results`` CTEs. ``source`` must have ``file`` and ``linha`` columns."""
    return f"""
literal AS (SELECT * REPLACE ({expand_template("coalesce(@::VARCHAR, '') AS @", BASE_COLUMNS)}) FROM {source}
), typed AS (
    SELECT *, {expand_template(integer("@") + " AS n_@", _INTEGER_COLUMNS)},
           {expand_template(number("@") + " AS n_@", _DECIMAL_COLUMNS)},
           {parse_date("data_inversa")} AS day, {parse_hour("horario")} AS clock,
           count(*) OVER (PARTITION BY file, id) AS same_id,
           count(*) OVER (PARTITION BY file, {BASE_COLUMNS_SQL}) AS same_row
    FROM literal
), cells AS (SELECT file, linha, coluna, valor FROM {unpivot("literal", BASE_COLUMNS)}
), column_checks AS (
    SELECT *, code || '-' || coluna AS regra, code = 'C10' AND nulo_permitido AS tolerated
    FROM (SELECT *, unnest([
              'C10', 'C11', if(padrao IS NOT NULL, 'C20', NULL),
              if(tipo IN ('inteiro', 'decimal'), 'C30', NULL),
              if(coalesce(minimo, maximo) IS NOT NULL, 'C40', NULL),
              if(tipo = 'categoria', 'C50', NULL),
              if(tipo = 'categoria_multivalorada', 'C51', NULL),
              if(tipo = 'categoria_multivalorada', 'C52', NULL)
          ]) AS code FROM contract_columns)
    WHERE code IS NOT NULL
), catalog AS (
    SELECT regra, CASE WHEN tolerated THEN 'informativo' WHEN code = 'C11' THEN 'aviso'
                       ELSE severidade END AS severidade, [coluna] AS colunas, tolerated
    FROM column_checks
    UNION ALL
    SELECT *, false FROM contract_rules WHERE regra > 'E004' AND regra <> 'M401'
), bad_values AS (
    SELECT coluna, valor, regra
    FROM (SELECT *, {components("valor")} AS parts FROM (SELECT DISTINCT coluna, valor FROM cells))
    JOIN column_checks USING (coluna)
    WHERE CASE WHEN valor = '' THEN code = 'C10'
               WHEN code = 'C11' THEN {trim("valor")} <> valor
               WHEN code = 'C20' THEN NOT regexp_full_match(valor, padrao)
               WHEN code = 'C30' AND tipo = 'inteiro' THEN NOT regexp_full_match(valor, '-?[0-9]+')
               WHEN code = 'C30' THEN NOT regexp_full_match(valor, '-?[0-9]+(,[0-9]+)?')
               WHEN code = 'C40' AND (tipo = 'decimal' OR {integer("valor")} IS NOT NULL)
               THEN {number("valor")} < minimo::DECIMAL(18, 8)
                 OR {number("valor")} > maximo::DECIMAL(18, 8)
               WHEN code = 'C50' THEN NOT list_contains(dominio, valor)
               WHEN code = 'C51' THEN NOT list_has_all(dominio, parts)
               WHEN code = 'C52'
               THEN len([i FOR i IN range(1, len(parts)) IF parts[i] >= parts[i + 1]]) > 0 END
), offences AS (
    SELECT file, linha, regra FROM cells JOIN bad_values USING (coluna, valor)
    UNION ALL
    FROM (SELECT file, linha, unnest([{_VIOLATED_RULES}]) AS regra FROM typed) WHERE regra IS NOT NULL
), tallies AS (
    SELECT file, regra, count(*) AS found FROM offences GROUP BY ALL
    UNION ALL
    SELECT file, 'X315', count(*) FROM offences WHERE regra LIKE 'C11-%' GROUP BY file
    UNION ALL
    SELECT file, 'M404', count(*) FROM (
        SELECT file FROM literal WHERE elegivel_modelo = 'Sim'
        GROUP BY file, classificacao_acidente HAVING count(*) < 30
    ) GROUP BY file
), sizes AS (
    SELECT file, count(linha) AS total, count(day) AS dated,
           count(*) FILTER (elegivel_modelo = 'Sim') AS eligible
    FROM {files} LEFT JOIN typed USING (file) GROUP BY file
), counted AS (
    SELECT *, regra IN ('T202', 'T203') AND dated = 0 AS unchecked,
           CASE WHEN unchecked THEN 0 WHEN regra = 'X315' THEN 44 * total
                WHEN regra IN ('M404', 'M405') THEN eligible ELSE total END AS linhas_avaliadas,
           CASE regra WHEN 'E005' THEN (total = 0)::INT WHEN 'M403' THEN if(eligible = 0, total, 0)
                ELSE coalesce(found, 0) END AS violacoes
    FROM (SELECT *, unnest((SELECT list(regra) FROM catalog)) AS regra FROM sizes)
    JOIN catalog USING (regra) LEFT JOIN tallies USING (file, regra)
), results AS (
    SELECT file, regra, severidade,
           CASE WHEN unchecked THEN 'NAO_VERIFICADA'
                WHEN violacoes > 0 AND NOT tolerated OR regra = 'M403' AND eligible = 0
                THEN 'FALHOU' ELSE 'PASSOU' END AS status, linhas_avaliadas, violacoes
    FROM counted
)"""


def gate(table: str) -> str:
    """Return SQL that evaluates the quality gate on ``table``, treating it as a single file."""
    return f"""
WITH {build_audit_ctes(f"(SELECT 0 AS file, row_number() OVER () AS linha, {BASE_COLUMNS_SQL} FROM {table})")}
SELECT (SELECT total FROM sizes) AS linhas,
       count(*) FILTER (status <> 'PASSOU' AND severidade = 'critico') AS criticas,
       count(*) FILTER (status <> 'PASSOU' AND severidade = 'aviso') AS avisos,
       CASE WHEN criticas > 0 THEN 'REPROVADA' WHEN avisos > 0 THEN 'APROVADA_COM_RESSALVAS'
            ELSE 'APROVADA' END AS status_global, criticas = 0 AS liberada
FROM results
"""


QUALITY_GATE = " UNION ALL ".join(
    f"SELECT '{table}' AS base, * FROM ({gate(table)})"
    for table in ("occurrences", "occurrence_drafts")
)

CLEANED_BASE_RULES = f"""
WITH {build_audit_ctes(f"(SELECT 0 AS file, row_number() OVER () AS linha, * FROM ({CLEAN_BASE}))")}
SELECT * EXCLUDE (file) FROM results
"""

DRAFTS_AUDIT_CTES = (
    f"WITH {build_audit_ctes('(SELECT 0 AS file, * FROM occurrence_drafts)')}"
)
_RESULTS_QUERY_PREFIX = (
    f"{DRAFTS_AUDIT_CTES} SELECT * EXCLUDE (file) FROM results WHERE"
)
_IS_COUNT_RULE = (
    "regra IN ('X301', 'X302', 'X303', 'X304', 'X305', 'X312', 'X313', 'X314')"
)

KEY_RULES = f"{_RESULTS_QUERY_PREFIX} regra LIKE 'E%'"
COLUMN_RULES = f"{_RESULTS_QUERY_PREFIX} regra LIKE 'C%'"
TEMPORAL_RULES = f"{_RESULTS_QUERY_PREFIX} regra LIKE 'T%'"
COUNT_RULES = f"{_RESULTS_QUERY_PREFIX} {_IS_COUNT_RULE}"
DERIVED_RULES = f"{_RESULTS_QUERY_PREFIX} regra LIKE 'X%' AND NOT {_IS_COUNT_RULE}"
ELIGIBILITY_RULES = f"{_RESULTS_QUERY_PREFIX} regra LIKE 'M%'"

VIOLATING_ROWS = f"""
{DRAFTS_AUDIT_CTES}
SELECT linha, lote, id, list(regra ORDER BY regra) AS regras,
       arg_min(severidade, list_position(['critico', 'aviso', 'informativo'], severidade))
           AS pior_severidade
FROM offences JOIN catalog USING (regra) JOIN literal USING (linha)
WHERE NOT tolerated GROUP BY ALL
"""

RULE_EXAMPLES = f"""
{DRAFTS_AUDIT_CTES}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY regra ORDER BY linha) AS ordem,
           count(*) OVER (PARTITION BY regra) AS violacoes
    FROM offences JOIN catalog USING (regra) WHERE NOT tolerated QUALIFY ordem <= 5
), by_name AS (SELECT linha, map(list(coluna), list(valor)) AS cell FROM cells GROUP BY linha)
SELECT regra, ordem, linha, cell['id'] AS id, [cell[name] FOR name IN colunas] AS valores, violacoes
FROM ranked JOIN by_name USING (linha)
"""

DUPLICATE_ID_ROWS = f"""
{DRAFTS_AUDIT_CTES}
SELECT linha, lote, id, same_id AS linhas_com_id,
       count(DISTINCT lote) OVER (PARTITION BY id) AS lotes_com_id,
       count(DISTINCT [{BASE_COLUMNS_SQL}]) OVER (PARTITION BY id) AS versoes, same_row > 1 AS copia_integral
FROM typed WHERE same_id > 1
"""

_HEADER_CTES = r"""expected AS (SELECT list(coluna) AS known FROM contract_columns), headers AS (
    SELECT *, [name FOR name IN known IF NOT list_contains(names, name)] AS missing
    FROM (SELECT lote, string_split(regexp_replace(cabecalho, '^\x{feff}', ''), ';') AS names,
                 (FROM expected) AS known
          FROM draft_manifests)
)"""

HEADER_RULES = f"""
WITH {_HEADER_CTES}, findings AS (
    SELECT lote, names, unnest(['E001', 'E002', 'E003', 'E004']) AS regra, unnest([
        missing,
        [name FOR name IN list_distinct(names) IF len([n FOR n IN names IF n = name]) > 1],
        [name FOR name IN names
         IF {trim("name")} = '' OR name LIKE 'Unnamed%' OR lower(name) IN ('index', 'level_0')],
        [name FOR name IN names IF NOT list_contains(known, name)]
    ]) AS offenders FROM headers
)
SELECT lote, regra, severidade, if(len(offenders) > 0, 'FALHOU', 'PASSOU') AS status,
       len(names) AS linhas_avaliadas, len(offenders) AS violacoes,
       list_sort(offenders)[1:5] AS exemplos
FROM findings JOIN contract_rules USING (regra)
"""

UNVERIFIABLE_RULES = f"""
WITH {_HEADER_CTES}, needs AS (
    SELECT 'C1-' || coluna AS regra, severidade, coluna FROM contract_columns
    UNION ALL
    SELECT regra, if(regra IN ('T203', 'M404'), 'critico', severidade), unnest(colunas)
    FROM contract_rules WHERE regra <> 'M405'
)
SELECT lote, regra, severidade, 'NAO_VERIFICADA' AS status,
       list(coluna ORDER BY coluna) AS colunas_ausentes
FROM (SELECT lote, unnest(missing) AS coluna FROM headers) JOIN needs USING (coluna) GROUP BY ALL
"""

RECONCILIATION_RULE = """
WITH files AS (
    SELECT *, (SELECT count(*) FROM occurrence_drafts WHERE lote = draft_manifests.lote) AS linhas,
           duplicatas_removidas::HUGEINT + linhas_quarentena + linhas_mantidas AS routed
    FROM draft_manifests
), checked AS (
    SELECT *, reconciliar AND routed + linhas_entrada + ocorrencias_declaradas IS NOT NULL AS known,
           (routed <> linhas_entrada)::INT + (ocorrencias_declaradas <> linhas)::INT AS faults
    FROM files
)
SELECT lote, 'M401' AS regra, 'critico' AS severidade,
       CASE WHEN NOT reconciliar THEN 'NAO_APLICAVEL' WHEN NOT known THEN 'NAO_VERIFICADA'
            WHEN faults > 0 THEN 'FALHOU' ELSE 'PASSOU' END AS status,
       if(known, linhas_entrada, 0) AS linhas_avaliadas, if(known, faults, 0) AS violacoes, linhas
FROM checked
"""

EXPORT_RULES = f"""
WITH {build_audit_ctes(
    "(SELECT lote AS file, * FROM occurrence_drafts)", "(SELECT lote AS file FROM draft_manifests)"
)}, unverifiable AS ({UNVERIFIABLE_RULES}), combined AS (
    SELECT * EXCLUDE (exemplos) FROM ({HEADER_RULES})
    UNION ALL SELECT * EXCLUDE (linhas) FROM ({RECONCILIATION_RULE})
    UNION ALL SELECT * EXCLUDE (colunas_ausentes), 0, 0 FROM unverifiable
    UNION ALL
    FROM results ANTI JOIN unverifiable ON lote = file AND unverifiable.regra =
        replace(regexp_replace(results.regra, '^C..', 'C1'), 'M405', 'M404')
)
SELECT *, coalesce({percent("violacoes", "linhas_avaliadas", 6)}, 0) AS pct_violacoes FROM combined
"""

_RULE_LIST_TEMPLATE = "coalesce(list(regra ORDER BY regra) FILTER ({}), [])"

_STATUS_COUNTS = expand_template(
    "count(*) FILTER (status = upper('@')) AS @",
    ("passou", "falhou", "nao_verificada", "nao_aplicavel"),
)

RULE_STATUS_COUNTS = f"""
SELECT regra, severidade, {_STATUS_COUNTS},
       coalesce(sum(violacoes) FILTER (status = 'FALHOU'), 0)::BIGINT AS violacoes
FROM ({EXPORT_RULES}) GROUP BY regra, severidade
"""

EXPORT_VERDICTS = f"""
SELECT lote,
       CASE WHEN bool_or(bad AND critical) THEN 'REPROVADA'
            WHEN bool_or(bad AND severidade = 'aviso') THEN 'APROVADA_COM_RESSALVAS'
            ELSE 'APROVADA' END AS status_global,
       {_STATUS_COUNTS},
       {_RULE_LIST_TEMPLATE.format("critical AND status = 'FALHOU'")} AS criticas_falhadas,
       {_RULE_LIST_TEMPLATE.format("critical AND status = 'NAO_VERIFICADA'")} AS criticas_nao_verificadas,
       {_RULE_LIST_TEMPLATE.format("bad AND NOT critical")} AS ressalvas,
       bool_or(bad AND critical)::INT AS codigo_saida
FROM (SELECT *, status IN ('FALHOU', 'NAO_VERIFICADA') AS bad, severidade = 'critico' AS critical
      FROM ({EXPORT_RULES}))
GROUP BY lote
"""

DECLARED_AND_MEASURED = f"""
WITH measured AS (
    SELECT lote, count(*) AS lines, count(DISTINCT cells[1]) AS ids,
           count(*) - count(DISTINCT cells) AS repeats, sum({integer("qtd_mortos")}) AS deaths,
           sum(len([cell FOR cell IN cells IF cell = ''])) AS empties
    FROM (SELECT lote, qtd_mortos, [{expand_template("coalesce(@, '')", BASE_COLUMNS)}] AS cells
          FROM occurrence_drafts)
    GROUP BY lote
)
SELECT * REPLACE (coalesce(depois, 0)::BIGINT AS depois) FROM (
    SELECT lote,
           unnest(['linhas', 'ids_distintos', 'duplicatas_exatas', 'mortos_por_linha',
                   'mortos_por_pessoa', 'celulas_vazias']) AS metrica,
           unnest([linhas_entrada, ids_brutos, duplicatas_removidas, mortos_por_linha,
                   mortos_por_pessoa, NULL]) AS antes,
           unnest([lines, ids, repeats, deaths, deaths, empties]) AS depois
    FROM draft_manifests LEFT JOIN measured USING (lote)
)
"""

_CAST_TEMPLATES = {
    "data_inversa": parse_date("drafts.@"),
    "horario": f"if({parse_hour('drafts.@')} IS NULL, NULL, drafts.@)",
    **dict.fromkeys(_INTEGER_COLUMNS, integer("drafts.@")),
    **dict.fromkeys(
        _DECIMAL_COLUMNS, f"round({number('drafts.@')}, 8)::DECIMAL(18, 8)"
    ),
}
_CAST_EXPRESSIONS = {
    name: _CAST_TEMPLATES.get(name, "nullif(drafts.@, '')").replace("@", name)
    for name in BASE_COLUMNS
}
_CAST_FAILURES = ", ".join(
    f"if(drafts.{name} <> '' AND {expr} IS NULL, '{name}', NULL)"
    for name, expr in _CAST_EXPRESSIONS.items()
)

TYPED_DRAFTS = f"""
SELECT linha, {", ".join(f"{expr} AS {name}" for name, expr in _CAST_EXPRESSIONS.items())},
       [name FOR name IN [{_CAST_FAILURES}] IF name IS NOT NULL] AS falhas
FROM occurrence_drafts AS drafts
"""
