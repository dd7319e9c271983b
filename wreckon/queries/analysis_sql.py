"""DuckDB reference SQL for the analysis queries."""

from wreckon.queries.shared_sql import (
    CLASS_COUNTS,
    EXAMPLES_CTE,
    IS_KNOWN_CLASS,
    MODEL_INPUTS,
    category,
    components,
    expand_template,
    integer,
    to_list_literal,
    unpivot,
    number,
    percent,
)
from wreckon.queries.validation_sql import gate
from wreckon.schema import CLASSES, TIME_BANDS, DAY_PHASES, WEEKDAYS

_TOTAL = f"count(*) FILTER ({IS_KNOWN_CLASS}) AS total_no_grupo"
_CLASS_PERCENTAGES = expand_template(
    percent("@", "total_no_grupo", 2) + " AS pct_@", CLASSES
)
_SMALL_GROUP_FLAG = "if(total_no_grupo < 200, 'Sim', 'Não') AS grupo_pequeno"
_CATEGORY_SORT_ORDER = f"""list_position(CASE dimensao
    WHEN 'faixa_horaria' THEN {to_list_literal(TIME_BANDS)} WHEN 'dia_semana' THEN {to_list_literal(WEEKDAYS)}
    WHEN 'fase_dia' THEN {to_list_literal(DAY_PHASES)} END, categoria) NULLS LAST, categoria"""
_DIMENSIONS = tuple(name for name in MODEL_INPUTS if name not in ("mes", "tracado_via"))

VICTIM_SUMS = expand_template(
    f"coalesce(sum({integer('qtd_@')}), 0)::BIGINT AS @", ("feridos", "mortos")
)

SEVERITY_COMPOSITION = f"""
WITH counts AS (
    SELECT coluna AS dimensao, {category("valor")} AS categoria, {CLASS_COUNTS}, {_TOTAL}
    FROM {unpivot("occurrences", _DIMENSIONS)}
    WHERE classificacao_acidente <> '' AND (SELECT liberada FROM ({gate("occurrences")}))
    GROUP BY 1, 2
)
SELECT dimensao, categoria,
       row_number() OVER (PARTITION BY dimensao ORDER BY {_CATEGORY_SORT_ORDER}) AS ordem,
       {", ".join(CLASSES)}, total_no_grupo, {_CLASS_PERCENTAGES},
       {percent("total_no_grupo", "sum(total_no_grupo) OVER (PARTITION BY dimensao)", 2)}
           AS pct_do_total, {_SMALL_GROUP_FLAG}
FROM counts
"""

CLASS_DISTRIBUTION = f"""
SELECT classe,
       row_number() OVER (
           ORDER BY list_position({to_list_literal(CLASSES.values())}, classe) NULLS LAST, classe
       ) AS ordem,
       acidentes, {percent("acidentes", "sum(acidentes) OVER ()", 3)} AS pct
FROM (SELECT {category("classificacao_acidente")} AS classe, count(*) AS acidentes
      FROM occurrences GROUP BY 1)
"""

VOLUME_SERIES = f"""
WITH counts AS (
    SELECT coluna AS dimensao, {category("valor")} AS categoria, count(*) AS acidentes,
           coluna = 'condicao_metereologica' AS is_weather
    FROM {unpivot("occurrences", ("dia_semana", "faixa_horaria", "condicao_metereologica"))}
    WHERE classificacao_acidente <> '' AND (is_weather OR valor <> '') GROUP BY ALL
)
SELECT dimensao, categoria,
       row_number() OVER (
           PARTITION BY dimensao ORDER BY if(is_weather, acidentes, 0), {_CATEGORY_SORT_ORDER}
       ) AS ordem,
       acidentes, {percent("acidentes", "sum(acidentes) OVER (PARTITION BY dimensao)", 1)} AS pct
FROM counts WHERE NOT is_weather OR acidentes >= 200
"""

CATEGORY_COMPOSITION = f"""
SELECT coluna AS dimensao, valor AS categoria, classificacao_acidente AS classe,
       CASE [coluna, valor] WHEN ['fim_de_semana', 'Não'] THEN 'Dia útil'
            WHEN ['fim_de_semana', 'Sim'] THEN 'Fim de semana' ELSE valor END AS rotulo,
       count(*) AS acidentes,
       sum(count(*)) OVER (PARTITION BY coluna, valor)::BIGINT AS total_na_categoria,
       100 * acidentes / total_na_categoria AS pct
FROM {unpivot("occurrences", ("uso_solo", "fim_de_semana", "tipo_pista"))}
WHERE valor <> '' AND {IS_KNOWN_CLASS} GROUP BY 1, 2, 3
"""

SEVERITY_BY_LAYOUT_COMPONENT = f"""
WITH layouts AS (
    SELECT *, list_distinct({components("tracado_via")}) AS parts
    FROM occurrences WHERE {IS_KNOWN_CLASS}
)
SELECT componente, {CLASS_COUNTS}, {_TOTAL}, {_CLASS_PERCENTAGES}, {_SMALL_GROUP_FLAG}
FROM (SELECT *, unnest(if(len(parts) > 0, parts, ['(ausente)'])) AS componente FROM layouts)
GROUP BY componente
"""

SEVERITY_BY_STATE_AND_MONTH = f"""
SELECT ['uf_mes', 'uf', 'mes', 'total'][grouping(state, month) + 1] AS nivel,
       coalesce(state, '(todos)') AS uf, coalesce(month, '(todos)') AS mes,
       {CLASS_COUNTS}, {_TOTAL}, {VICTIM_SUMS},
       {percent("fatais", "total_no_grupo", 2)} AS pct_fatais, {_SMALL_GROUP_FLAG}
FROM (SELECT *, {category("uf")} AS state, {category("mes")} AS month FROM occurrences)
WHERE {IS_KNOWN_CLASS} GROUP BY CUBE (state, month) HAVING count(*) > 0
"""

SEVERITY_ASSOCIATION = f"""
WITH {EXAMPLES_CTE}, observed AS (
    SELECT coluna, valor, classe, count(*) AS n,
           sum(n) OVER (PARTITION BY coluna, valor) * sum(n) OVER (PARTITION BY coluna, classe)
               / sum(n) OVER (PARTITION BY coluna) AS expected
    FROM {unpivot("examples", MODEL_INPUTS)} GROUP BY 1, 2, 3
), tables AS (
    SELECT coluna AS entrada, count(DISTINCT valor) AS categorias, sum(n)::BIGINT AS exemplos,
           count(DISTINCT classe) AS classes,
           sum((n - expected) ^ 2 / expected) + sum(n) - sum(expected) AS qui_quadrado
    FROM observed GROUP BY coluna
)
SELECT entrada, categorias, exemplos, (categorias - 1) * (classes - 1) AS graus_liberdade,
       qui_quadrado,
       coalesce(sqrt(qui_quadrado / nullif(exemplos * (least(categorias, classes) - 1), 0)), 0)
           AS v_cramer
FROM tables
"""

SEVERITY_PATTERNS = f"""
WITH {EXAMPLES_CTE}, classes AS (
    SELECT classe, count(*) AS size, sum(count(*)) OVER () AS total FROM examples GROUP BY classe
), counts AS (
    SELECT [{expand_template("'@=' || @", MODEL_INPUTS)}] AS conditions, classe, count(*) AS na_classe
    FROM examples GROUP BY classe, CUBE ({", ".join(MODEL_INPUTS)})
), covered AS (
    SELECT *, sum(na_classe) OVER (PARTITION BY conditions)::BIGINT AS cobertos FROM counts
)
SELECT array_to_string(conditions, ' & ') AS padrao, classe, list_count(conditions) AS tamanho,
       cobertos, na_classe, (na_classe * total) / (cobertos * size) AS lift
FROM covered JOIN classes USING (classe)
WHERE tamanho > 0 AND cobertos >= 200 AND 100 * cobertos >= total
  AND 4 * na_classe * total >= 5 * cobertos * size
"""

ROAD_HOTSPOTS = f"""
WITH located AS (
    SELECT uf, {integer("br")} AS road, floor({number("km")})::INT AS post, classificacao_acidente,
           {integer("qtd_feridos")} AS hurt, {integer("qtd_mortos")} AS dead
    FROM occurrences WHERE uf <> '' AND {number("km")} >= 0.1
), stretches AS (
    SELECT uf, road AS br, marco, count(*) AS acidentes,
           count(*) FILTER (classificacao_acidente = 'Com Vítimas Fatais') AS fatais,
           coalesce(sum(hurt), 0)::BIGINT AS feridos, coalesce(sum(dead), 0)::BIGINT AS mortos
    FROM (SELECT DISTINCT uf, road, post AS marco FROM located) JOIN located USING (uf, road)
    WHERE abs(post - marco) <= 2 GROUP BY ALL
)
SELECT uf, br, marco,
       row_number() OVER (PARTITION BY uf ORDER BY acidentes DESC, br, marco) AS posicao,
       acidentes, fatais, feridos, mortos
FROM stretches AS own
WHERE acidentes >= 2 AND NOT EXISTS (
    FROM stretches AS rival
    WHERE rival.uf = own.uf AND rival.br = own.br AND abs(rival.marco - own.marco) <= 4
      AND (rival.acidentes, own.marco) > (own.acidentes, rival.marco)
)
"""
