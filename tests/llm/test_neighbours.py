"""Test the nearest-neighbour block join against brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from wreckon.llm import neighbours, queries, queries_sql
from wreckon.sources.tables import create_small_dataframe


def make_embeddings_df(spark, pairs, element_type="FLOAT"):
    rows = (
        {"vec_id": vec_id, "embedding": vector, "score": "mine"}
        for vec_id, vector in pairs
    )
    return create_small_dataframe(
        spark, rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>, score STRING"
    )


def collect_rankings(neighbours_df) -> dict[int, list[int]]:
    rankings = {}
    for row in sorted(collect_rows(neighbours_df), key=lambda row: row["rank"]):
        rankings.setdefault(row["query_id"], []).append(row["vec_id"])
    return rankings


@pytest.mark.parametrize("width", [16, 1100])
def test_recall_is_perfect_with_duplicates_and_near_ties(spark, width):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(600, width))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 1e-3 * rng.normal(size=(100, width))
    vectors[2::6] *= 10.0 ** rng.integers(-20, 20, (100, 1))
    vectors = vectors.astype(np.float32).astype(float)
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours_df = neighbours.find_nearest_neighbours(
        df.filter("vec_id % 7 = 0"), df, block_rows=30, wave_bytes=400 * width
    )

    norms = np.linalg.norm(vectors, axis=1)
    expected = []
    for query_id in range(0, 600, 7):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        expected += (
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": scores[vec_id],
            }
            for rank, vec_id in enumerate(ranked_ids[:5], 1)
        )
    assert_same_rows(collect_rows(neighbours_df), expected)


def test_excludes_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    df = make_embeddings_df(
        spark,
        [
            (0, [1.0, 0.0]),
            (0, [1.0, 0.0]),
            (1, [1e300, 1e300]),
            (2, [-1e-300, 0.0]),
            (2, [1.0, 0.0]),
            (3, [1.0, 0.0, 0.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
        "DOUBLE",
    )
    assert collect_rankings(neighbours.find_nearest_neighbours(df, df)) == {
        0: [1, 2],
        1: [0, 2],
        2: [1, 0],
    }


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        neighbours.find_nearest_neighbours(df, empty_df).isEmpty()
        and neighbours.find_nearest_neighbours(empty_df, df).isEmpty()
    )


def test_query_matches_reference_sql(spark, supplied):
    actual = collect_rows(queries.nearest_embeddings(spark, supplied))
    assert_same_rows(actual, run_sql(queries_sql.NEAREST_EMBEDDINGS, supplied))
