WITH offers AS MATERIALIZED (
    SELECT p.record_id AS profile_id, u.record_id, u.price, u.embedding,
           coalesce(list_contains(p.seen_codes, u.code), false) AS seen
    FROM vector_records p, ({{usable_records}}) u
    WHERE p.kind = 'profile' AND u.kind = 'product'
),
tastes AS (
    SELECT profile_id, list(mean ORDER BY dimension) AS taste
    FROM (
        SELECT profile_id, dimension, avg(embedding[dimension]) AS mean
        FROM offers, range(1, 385) AS dimensions (dimension) WHERE seen GROUP BY ALL
    )
    GROUP BY profile_id
    HAVING bool_or(mean != 0)
),
scored AS (
    SELECT *, list_cosine_similarity(taste, embedding) AS affinity
    FROM tastes JOIN offers USING (profile_id) WHERE NOT seen
)
SELECT profile_id,
       row_number() OVER (PARTITION BY profile_id ORDER BY round(affinity, 6) DESC, record_id)::INT AS place,
       record_id, price, affinity
FROM scored
QUALIFY place <= 5
