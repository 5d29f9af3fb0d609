WITH usable AS MATERIALIZED ({{usable_records}}),
revisions AS (
    SELECT * FROM usable WHERE kind = 'revision'
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY created_at DESC NULLS LAST, record_id DESC) = 1
),
refreshed AS MATERIALIZED (
    SELECT d.record_id, r.record_id AS revision_id, coalesce(r.embedding, u.embedding) AS vector
    FROM vector_records d LEFT JOIN usable u USING (record_id) LEFT JOIN revisions r ON r.code = d.code
    WHERE d.kind = 'document' AND vector IS NOT NULL
),
scored AS (
    SELECT s.record_id AS search_id, d.record_id, list_cosine_similarity(s.embedding, vector) AS similarity, revision_id
    FROM usable s, refreshed d WHERE s.kind = 'search'
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(similarity, 6) DESC, record_id)::INT AS place,
       record_id, similarity, revision_id
FROM scored
QUALIFY place <= 3
