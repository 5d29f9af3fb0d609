WITH written AS (
    SELECT record_id, [if(isfinite(value), printf('%.6f', value::DOUBLE), 'NaN') FOR value IN embedding] AS texts
    FROM vector_records
)
SELECT record_id, if(texts IS NULL, NULL, concat('[', array_to_string(texts, ','), ']')) AS literal,
       CASE WHEN texts IS NULL THEN 'missing' WHEN list_contains(texts, 'NaN') THEN 'bad_value'
            WHEN len(texts) != 384 THEN 'bad_size' ELSE 'loaded' END AS outcome,
       len(texts)::INT AS dims,
       CASE WHEN outcome = 'loaded' THEN texts::FLOAT[] END AS embedding
FROM written
