-- Ten rounds of Lloyd's algorithm in whole numbers, with every distance computed directly.
WITH RECURSIVE kept AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
centroids(done, cluster, centroid) AS (
    SELECT 0, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INTEGER AS cluster, vector
    FROM kept
    QUALIFY cluster < 8
    UNION ALL (
        WITH assigned AS (
            SELECT cluster, vector
            FROM kept JOIN centroids ON done < 10
            QUALIFY row_number() OVER (
                PARTITION BY vec_id
                ORDER BY list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i]))), cluster
            ) = 1
        ),
        means AS (
            SELECT cluster, place, (sum(x) - (sum(x) % count(*) + count(*)) % count(*)) // count(*) AS mean
            FROM (SELECT cluster, unnest(vector) AS x, generate_subscripts(vector, 1) AS place FROM assigned)
            GROUP BY cluster, place
        ),
        moved AS (SELECT cluster, list(mean::BIGINT ORDER BY place) AS mean FROM means GROUP BY cluster)
        SELECT done + 1, cluster, coalesce(mean, centroid)
        FROM centroids LEFT JOIN moved USING (cluster)
        WHERE done < 10
    )
),
nearest AS (
    SELECT vec_id, cluster, centroid,
           list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
    FROM kept JOIN centroids ON done = 10
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM nearest
