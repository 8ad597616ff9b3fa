-- Every query scored against every other vector, a component at a time.
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
           coalesce(list_sum(list_transform(asked.vector, lambda x, place: x * offered.vector[place])), 0) AS score
    FROM usable AS asked JOIN usable AS offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 10
