SELECT search_id, filter_name,
       row_number() OVER (PARTITION BY search_id, filter_name ORDER BY round(similarity, 6) DESC, record_id)::INT
           AS place,
       record_id, similarity
FROM ({{search_pairs}}), unnest(['category', 'price', 'threshold']) AS filters (filter_name)
WHERE CASE filter_name WHEN 'category' THEN kind = 'document' AND category = search_category
                       WHEN 'price' THEN kind = 'product' AND price <= 400
                       ELSE kind = 'document' AND similarity >= 0.7 END
QUALIFY place <= if(filter_name = 'threshold', 20, 4)
