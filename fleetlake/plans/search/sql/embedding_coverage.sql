SELECT kind, model_name, count(*) AS records, count(*) FILTER (embedding IS NULL) AS missing,
       count(*) FILTER (len(embedding) != 384) AS wrong_size,
       count(*) FILTER (len(embedding) = 384 AND NOT is_usable) AS degenerate, count(*) FILTER (is_usable) AS usable,
       count(model_name) OVER (PARTITION BY kind) > 1 AS mixed_models
FROM (SELECT *, record_id IN (SELECT record_id FROM ({{usable_records}})) AS is_usable FROM vector_records)
GROUP BY kind, model_name
