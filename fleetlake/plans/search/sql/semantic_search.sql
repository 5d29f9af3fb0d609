SELECT search_id, metric,
       row_number() OVER (
           PARTITION BY search_id, metric
           ORDER BY round(CASE metric WHEN 'cosine' THEN -similarity WHEN 'l2' THEN l2_distance
                                      ELSE -dot_product END, 6),
                    record_id)::INT AS place,
       record_id, similarity, l2_distance, dot_product
FROM ({{search_pairs}}), unnest(['cosine', 'l2', 'dot']) AS metrics (metric)
WHERE kind = 'document'
QUALIFY place <= 5
