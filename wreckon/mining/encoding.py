"""One-hot encoding fitted on training examples only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wreckon.functions.sql import (
    aggregate,
    array,
    assign,
    literal,
    names_where,
    project,
    quoted,
    text_array,
)
from wreckon.functions.text import fill_missing_label
from wreckon.mining.examples import categories
from wreckon.operators.joins import LookupTable
from wreckon.operators.ranking import with_global_row_number
from wreckon.sources import scratch


def vocabulary(examples: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Index the distinct categories in ``examples`` from 0, by feature and then lexicographically.

    ``atributo`` is the name of the category's one-hot column, as in a tree's feature importances.
    """
    unpivoted = examples.selectExpr(
        f"posexplode({categories(inputs)}) AS (input, categoria)"
    )
    category_counts = aggregate(unpivoted, ["input", "categoria"], exemplos="count(*)")
    feature_name = f"{text_array(inputs)}[input]"
    return project(
        with_global_row_number(category_counts.sort("input", "categoria")),
        indice="int(position - 1)",
        entrada=feature_name,
        categoria="categoria",
        atributo=f"concat({feature_name}, '_', categoria)",
        exemplos="exemplos",
    )


class OneHotEncoder:
    """Encodes rows using the :func:`vocabulary` of ``examples``, kept as a table so it can scale."""

    def __init__(self, examples: DataFrame, inputs: Sequence[str]):
        entries = project(
            vocabulary(examples, inputs), "entrada", "categoria", "indice"
        )
        self.inputs = tuple(inputs)
        self.vocabulary = LookupTable(entries, ["entrada", "categoria"])
        self.width = entries.count()

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Encode each row as a sparse binary vector: its size ``largura`` and active ``indices``.

        Unseen categories set no index; ``desconhecidas`` lists the features that had one.
        """
        index_columns = {name: f"_slot_{name}" for name in self.inputs}
        df = project(df, *keep, *self.inputs)
        for name, index_column in index_columns.items():
            with_join_keys = assign(
                df, entrada=literal(name), categoria=fill_missing_label(quoted(name))
            )
            df = self.vocabulary.attach(with_join_keys, "left").withColumnRenamed(
                "indice", index_column
            )
            if not self.vocabulary.is_small:
                # A large-table join first counts its input's keys, so materialize to avoid
                # recomputing all earlier joins on each iteration.
                df = scratch.materialize(df)
        return project(
            df,
            *keep,
            largura=str(self.width),
            indices=f"array_compact({array(map(quoted, index_columns.values()))})",
            desconhecidas=names_where(
                {
                    name: f"{quoted(index_columns[name])} IS NULL"
                    for name in index_columns
                }
            ),
        )
