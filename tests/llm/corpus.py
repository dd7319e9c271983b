"""Test document generators. All texts, people, accounts and insults are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from wreckon.sources.tables import create_small_dataframe

_SYLLABLES = "ba re mi to lu ka ne so vi da po ri an el os un ma te".split()
_FUNCTION_WORDS = "the of and to in is that with".split()


def generate_prose(rng: Random, num_sentences: int = 8) -> str:
    """Generate sentences that mix synthetic words with English function words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    def generate_sentence() -> str:
        return (
            " ".join(generate_word() for _ in range(rng.randint(6, 14))).capitalize()
            + "."
        )

    return "".join(
        generate_sentence() + rng.choice("  \n") for _ in range(num_sentences)
    ).strip()


def generate_fuzz_texts(
    seed: int, fragments: list[str], count: int, max_fragments: int
) -> list[str]:
    """Generate random concatenations of ``fragments`` to fuzz for unexpected edge cases."""
    rng = Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    rows = ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts))
    return create_small_dataframe(
        spark, rows, "doc_id BIGINT, text STRING"
    ).repartition(num_partitions, "doc_id")


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[name].to_pylist()
