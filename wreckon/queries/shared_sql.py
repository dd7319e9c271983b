"""Shared DuckDB SQL fragments for parsing values and cleaning rows.

This SQL favors readability over speed and shares only column names and labels with the library.
"""

from collections.abc import Iterable

from wreckon.schema import (
    NULL_MARKERS,
    ACCIDENT_ATTRIBUTES,
    BASE_COLUMNS,
    CLASSES,
    TIME_BANDS,
    INDICATORS,
    MONTHS,
    RAW_FIELDS,
    WEEKDAYS,
)

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
RAW_FIELDS_SQL = ", ".join(RAW_FIELDS)
BASE_COLUMNS_SQL = ", ".join(BASE_COLUMNS)
MODEL_INPUTS = (
    "dia_semana",
    "faixa_horaria",
    "fim_de_semana",
    "mes",
    "fase_dia",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def to_list_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return "[" + expand_template("'@'", values) + "]"


def nullify_markers(expr: str) -> str:
    """Return SQL that replaces null markers with null."""
    return f"CASE WHEN NOT list_contains({to_list_literal(NULL_MARKERS)}, {expr}) THEN {expr} END"


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(expr: str) -> str:
    """Return SQL that normalizes to NFC, cleans whitespace and invisible characters, and nulls blanks."""
    invisible_pattern = r"[\x{a0}\x{200b}-\x{200d}\x{feff}\t\r\n]+"
    normalized = (
        f"regexp_replace(nfc_normalize({expr}), '{invisible_pattern}', ' ', 'g')"
    )
    return f"nullif({trim(_collapse_whitespace(normalized))}, '')"


def fold(expr: str) -> str:
    """Return SQL that folds case and accents, emulating NFKD for Latin-1 since DuckDB lacks it."""
    lowercased = f"regexp_replace(lower({trim(expr)}), '\\p{{Zs}}', ' ', 'g')"
    return _collapse_whitespace(
        f"translate(strip_accents({lowercased}), 'ªº¹²³', 'ao123')"
    )


def integer(expr: str) -> str:
    """Return SQL that parses a string as an integer, or null if invalid."""
    matches_format = f"regexp_full_match({trim(expr)}, '-?[0-9]{{1,9}}')"
    return f"CASE WHEN {matches_format} THEN {trim(expr)} END::BIGINT"


def number(expr: str) -> str:
    """Return SQL that parses a string as a decimal, or null if invalid."""
    matches_format = f"regexp_full_match({trim(expr)}, '-?[0-9]{{1,9}}([,.][0-9]+)?')"
    return f"CASE WHEN {matches_format} THEN replace({trim(expr)}, ',', '.') END::DECIMAL(38, 28)"


def parse_date(expr: str) -> str:
    """Return SQL that parses a ``YYYY-MM-DD`` string as a date, or null if invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {matches_format} THEN try_cast({expr} AS DATE) END"


def parse_hour(expr: str) -> str:
    """Return SQL that extracts the hour from an ``HH:MM:SS`` string, or null if invalid."""
    matches_format = (
        f"regexp_full_match({expr}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
    )
    return f"CASE WHEN {matches_format} THEN left({expr}, 2) END::INT"


def components(expr: str) -> str:
    """Return SQL that splits a string on semicolons into trimmed, non-blank values."""
    return f"[{trim('piece')} FOR piece IN string_split({expr}, ';') IF {trim('piece')} <> '']"


def category(expr: str) -> str:
    """Return SQL that fills null or empty values with the missing-value label."""
    return f"coalesce(nullif({expr}, ''), '(ausente)')"


def divide_half_up(numerator: str, denominator: str, places: int) -> str:
    """Return SQL for a ratio of counts rounded half up, or null on division by zero."""
    scale = 10**places
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    return f"((({numerator})::HUGEINT * {2 * scale} + {divisor}) // (2 * {divisor}))::DOUBLE / {scale}"


def percent(numerator: str, denominator: str, places: int) -> str:
    """Return SQL for a percentage rounded half up."""
    return divide_half_up(f"100 * {numerator}", denominator, places)


def unpivot(table: str, columns: Iterable[str]) -> str:
    """Return a subquery that unpivots ``columns`` into ``coluna`` and ``valor``, keeping nulls."""
    return f"(FROM {table} UNPIVOT INCLUDE NULLS (valor FOR coluna IN ({', '.join(columns)})))"


def raw(source: str = "accident_rows") -> str:
    """Build the ``raw`` CTE, which reads ``source`` and replaces null markers with null."""
    return f"raw AS (SELECT * REPLACE ({expand_template(nullify_markers('@') + ' AS @', RAW_FIELDS)}) FROM {source})"


def build_cleaning_ctes(source: str = "accident_rows") -> str:
    """Build the CTEs from ``raw`` through ``steps``, ``standard`` and ``kept`` to ``base``."""
    return f"{raw(source)}, {_STANDARDIZATION_CTES}, {_ROUTING_CTES}, {_ROLLUP_CTES}"


def _collapse_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '{WHITESPACE_PATTERN}{{2,}}', ' ', 'g')"


def _format_comma_decimal(expr: str, places: int) -> str:
    return f"replace(round({number(expr)}, {places})::DECIMAL(20, {places})::VARCHAR, '.', ',')"


IS_KNOWN_CLASS = (
    f"list_contains({to_list_literal(CLASSES.values())}, classificacao_acidente)"
)
CLASS_COUNTS = ", ".join(
    f"count(*) FILTER (classificacao_acidente = '{label}') AS {name}"
    for name, label in CLASSES.items()
)
EXAMPLES_CTE = f"""examples AS (
    SELECT id, {expand_template(category("@") + " AS @", MODEL_INPUTS)}, classificacao_acidente AS classe
    FROM occurrences WHERE elegivel_modelo = 'Sim' AND {IS_KNOWN_CLASS}
)"""

_STANDARDIZATION_CTES = f"""
spellings AS (
    SELECT coluna, valor, {normalize_text("valor")} AS tidied,
           CASE WHEN NOT list_contains(tokens_ausencia, tidied) THEN tidied END AS present
    FROM (SELECT DISTINCT coluna, valor FROM {unpivot("raw", RAW_FIELDS)})
    JOIN raw_dictionary USING (coluna)
), parts AS (
    SELECT DISTINCT coluna, present,
           unnest(CASE coluna WHEN 'tracado_via' THEN {components("present")} ELSE [present] END)
               AS part
    FROM spellings
), mapped AS (
    SELECT parts.coluna, present,
           array_to_string(list_sort(list(DISTINCT coalesce(rotulo, part))), ';') AS label
    FROM parts
    LEFT JOIN category_maps AS maps ON maps.coluna = parts.coluna AND chave = {fold("part")}
    GROUP BY ALL
), outcomes AS (
    SELECT spellings.*,
           CASE coluna WHEN 'uf' THEN upper(replace(label, 'ß', 'SS')) ELSE label END AS labelled,
           CASE WHEN coluna = 'idade' AND {number("label")} NOT BETWEEN 0 AND 120 THEN NULL
                ELSE labelled END AS plausible
    FROM spellings LEFT JOIN mapped USING (coluna, present)
), steps AS (
    SELECT linha_origem, outcomes.*
    FROM {unpivot("raw", RAW_FIELDS)} AS cells
    JOIN outcomes ON outcomes.coluna = cells.coluna
                 AND outcomes.valor IS NOT DISTINCT FROM cells.valor
), standard AS (
    SELECT linha_origem, {expand_template("any_value(if(coluna = '@', plausible, NULL)) AS @", RAW_FIELDS)}
    FROM steps GROUP BY ALL
)"""

_ROUTING_CTES = f"""
conflicted AS (
    SELECT id FROM standard WHERE id IS NOT NULL GROUP BY id
    HAVING {expand_template("count(DISTINCT @) > 1", ACCIDENT_ATTRIBUTES, " OR ")}
), routed AS (
    SELECT linha_origem,
           CASE WHEN id IS NULL THEN 'null key'
                WHEN id IN (FROM conflicted)
                THEN 'colunas de ocorrencia com valores divergentes dentro do mesmo id'
           END AS motivo_quarentena, {RAW_FIELDS_SQL}
    FROM standard WHERE linha_origem IN (SELECT min(linha_origem) FROM raw GROUP BY {RAW_FIELDS_SQL})
), kept AS (FROM routed WHERE motivo_quarentena IS NULL)"""

_ROLLUP_CTES = f"""
persons AS (
    SELECT id, pesid, tipo_envolvido, estado_fisico, {integer("kept.idade")} AS idade, sexo,
           {expand_template(integer("kept.@") + " AS @", INDICATORS)},
           ({expand_template(f"coalesce({integer('kept.@')}, 0)", INDICATORS, " + ")} = 0)::INT
               AS sem_estado_fisico
    FROM kept WHERE pesid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, pesid ORDER BY linha_origem) = 1
), victims AS (
    SELECT id, count(*) AS pessoas, sum(sem_estado_fisico) AS estado_fisico_nao_informado,
           {expand_template("sum(@) AS @", INDICATORS)}
    FROM persons GROUP BY id
), accidents AS (
    SELECT id, {expand_template("max(@) AS @", ACCIDENT_ATTRIBUTES)},
           count(DISTINCT id_veiculo) AS qtd_veiculos,
           count(DISTINCT causa_acidente) AS qtd_causas_distintas,
           count(DISTINCT tipo_acidente) AS qtd_tipos_distintos,
           first(causa_acidente ORDER BY linha_origem) FILTER ({fold("causa_principal")} = 'sim')
               AS causa_principal_acidente,
           first(tipo_acidente ORDER BY linha_origem) FILTER (ordem_tipo_acidente = '1')
               AS tipo_acidente_principal
    FROM kept GROUP BY id
), derived AS (
    SELECT accidents.*, {parse_date("data_inversa")} AS day, {parse_hour("horario")} AS hora,
           year(day) AS ano, month(day) AS mes, {to_list_literal(MONTHS)}[month(day)] AS mes_nome,
           {to_list_literal(WEEKDAYS)}[isodow(day)] AS dia_semana_calculado,
           {to_list_literal(TIME_BANDS)}[hora // 6 + 1] AS faixa_horaria,
           {expand_template("coalesce(@, 0)::BIGINT AS qtd_@", ("pessoas", *INDICATORS))},
           coalesce(estado_fisico_nao_informado, 0)::BIGINT AS qtd_estado_fisico_nao_informado
    FROM accidents LEFT JOIN victims USING (id)
), base AS (
    SELECT {BASE_COLUMNS_SQL} FROM (
        SELECT * REPLACE (
                   CASE WHEN day IS NOT NULL THEN data_inversa END AS data_inversa,
                   CASE WHEN hora IS NOT NULL THEN horario END AS horario,
                   CASE WHEN {number("br")} % 1 = 0 THEN {number("br")}::INT END AS br,
                   {_format_comma_decimal("km", 1)} AS km,
                   {expand_template(_format_comma_decimal("@", 8) + " AS @", ("latitude", "longitude"))}),
               if({fold("dia_semana")} IS DISTINCT FROM {fold("dia_semana_calculado")},
                  'Sim', 'Não') AS dia_semana_divergente,
               if(isodow(day) >= 6, 'Sim', 'Não') AS fim_de_semana,
               qtd_feridos_leves + qtd_feridos_graves AS qtd_feridos,
               if(classificacao_acidente IS NULL, 'Sim', 'Não') AS alvo_ausente,
               if(classificacao_acidente IS NULL, 'Não', 'Sim') AS elegivel_modelo,
               if(classificacao_acidente IS NULL, 'classificacao_acidente ausente', NULL)
                   AS motivo_inelegibilidade,
               nullif(concat_ws('; ', {expand_template("if(@ IS NULL, '@', NULL)", MODEL_INPUTS)}), '')
                   AS entradas_ausentes
        FROM derived
    )
)"""
