"""DuckDB reference query for brute-force nearest neighbor search by cosine similarity."""

NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64
        AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
nearest AS (
    SELECT own.vec_id, other.vec_id AS neighbor_id, list_cosine_similarity(own.v, other.v) AS cosine,
        row_number() OVER (PARTITION BY own.vec_id ORDER BY round(cosine, 13) DESC, other.vec_id) AS rank
    FROM usable AS own JOIN usable AS other ON own.vec_id <> other.vec_id
    QUALIFY rank <= 5
)
SELECT vec_id, rank::INTEGER AS rank, neighbor_id, cosine FROM nearest
UNION ALL
SELECT vec_id, 0, NULL, NULL FROM embeddings ANTI JOIN usable USING (vec_id)"""
