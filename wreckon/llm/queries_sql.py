"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, min(embedding)::DOUBLE[] AS vector FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: x <> 0)) > 0
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_cosine_similarity(query.vector, other.vector) AS score
    FROM usable AS query JOIN usable AS other ON len(query.vector) = len(other.vector)
    WHERE query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
