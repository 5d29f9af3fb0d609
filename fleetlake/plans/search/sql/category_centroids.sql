SELECT category, max(members) AS documents, list(mean ORDER BY dimension) AS centroid
FROM (
    SELECT category, dimension, count(*) AS members, avg(component) AS mean
    FROM (
        SELECT category, generate_subscripts(embedding, 1) AS dimension, unnest(embedding) AS component
        FROM ({{usable_records}}) WHERE kind = 'document'
    )
    GROUP BY ALL
)
GROUP BY category
