"""DuckDB SQL equivalents of the modelling queries that need no trained tree or train/test split."""

from wreckon.queries.shared_sql import (
    EXAMPLES_CTE,
    MODEL_INPUTS,
    category,
    divide_half_up,
    to_list_literal,
    unpivot,
)
from wreckon.schema import CLASSES

TRAINING_TABLE = f"WITH {EXAMPLES_CTE} FROM examples"

CLASS_SUPPORT = f"""
SELECT *, suporte < 30 AS abaixo_de_30, suporte < 50 AS abaixo_de_50,
       sum(suporte) OVER () / (count(*) OVER () * suporte) AS peso_balanceado,
       count(list_position({to_list_literal(CLASSES.values())}, classe)) OVER () >= 2 AS treino_possivel
FROM (SELECT {category("classificacao_acidente")} AS classe, count(*) AS suporte
      FROM occurrences WHERE elegivel_modelo = 'Sim' GROUP BY 1)
"""

ONE_HOT_VOCABULARY = f"""
WITH {EXAMPLES_CTE}
SELECT row_number() OVER (ORDER BY list_position({to_list_literal(MODEL_INPUTS)}, coluna), valor)::INT - 1
           AS indice,
       coluna AS entrada, valor AS categoria, coluna || '_' || valor AS atributo,
       count(*) AS exemplos
FROM {unpivot("examples", MODEL_INPUTS)} GROUP BY coluna, valor
"""

ONE_HOT_DRAFTS = f"""
WITH {EXAMPLES_CTE}, vocabulary AS (
    SELECT coluna, valor, row_number() OVER (ORDER BY ordem_entrada, valor) - 1 AS slot
    FROM (SELECT DISTINCT coluna, valor FROM {unpivot("examples", MODEL_INPUTS)})
    JOIN contract_columns USING (coluna)
)
SELECT linha, (SELECT count(*) FROM vocabulary) AS largura,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS indices,
       coalesce(list(coluna ORDER BY ordem_entrada) FILTER (slot IS NULL), []) AS desconhecidas
FROM (SELECT linha, coluna, {category("valor")} AS valor
      FROM {unpivot("occurrence_drafts", MODEL_INPUTS)})
JOIN contract_columns USING (coluna) LEFT JOIN vocabulary USING (coluna, valor)
GROUP BY linha
"""

_PREDICTIONS = ", ".join(
    f"if(guess = '{label}', suporte, 0) AS prev_{name}"
    for name, label in CLASSES.items()
)

MAJORITY_BASELINE = f"""
WITH {EXAMPLES_CTE}, classes AS (
    SELECT classe, round(count(*) / 5)::BIGINT AS suporte, count(*) - suporte AS training
    FROM examples GROUP BY classe
), guessed AS (
    SELECT *, first(classe) OVER commonest AS guess, first(suporte) OVER commonest AS correct,
           sum(suporte) OVER () AS tested, count(nullif(suporte, 0)) OVER () AS tested_classes
    FROM classes WINDOW commonest AS (ORDER BY training DESC, classe)
), scored AS (
    SELECT *, if(classe = guess, correct, 0) AS hits,
           tested_classes + (correct = 0)::INT AS involved
    FROM guessed
)
SELECT classe, suporte, {_PREDICTIONS},
       coalesce({divide_half_up("hits", "tested", 4)}, 0) AS precisao,
       coalesce({divide_half_up("hits", "suporte", 4)}, 0) AS recall,
       coalesce({divide_half_up("2 * hits", "suporte + tested", 4)}, 0) AS f1,
       coalesce({divide_half_up("correct", "tested", 4)}, 0) AS acuracia_global,
       coalesce({divide_half_up("sign(correct)", "tested_classes", 4)}, 0) AS acuracia_balanceada,
       coalesce({divide_half_up("2 * correct", "(correct + tested) * involved", 4)}, 0) AS macro_f1
FROM scored
"""
