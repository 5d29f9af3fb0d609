WITH scored AS (
    SELECT search_id, record_id, similarity AS vector_score,
           coalesce(len(list_intersect(asked, offered)) / nullif(len(asked), 0), 0) AS text_score,
           0.6 * vector_score + 0.4 * text_score AS score
    FROM (
        SELECT *, list_distinct([lower(t) FOR t IN regexp_extract_all(question, '[\pL\p{Nd}]+')]) AS asked,
               [lower(t) FOR t IN regexp_extract_all(body, '[\pL\p{Nd}]+')] AS offered
        FROM ({{search_pairs}}) WHERE kind = 'document'
    )
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, record_id)::INT AS place,
       record_id, vector_score, text_score, score
FROM scored
QUALIFY place <= 8
