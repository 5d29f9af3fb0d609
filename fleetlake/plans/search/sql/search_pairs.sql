-- Every search with every record that it could find.
WITH usable AS MATERIALIZED ({{usable_records}})
SELECT s.record_id AS search_id, s.title AS question, s.category AS search_category, r.* EXCLUDE (embedding),
       list_cosine_similarity(s.embedding, r.embedding) AS similarity,
       list_distance(s.embedding, r.embedding) AS l2_distance,
       list_inner_product(s.embedding, r.embedding) AS dot_product
FROM usable s, usable r
WHERE s.kind = 'search'
