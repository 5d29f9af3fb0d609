SELECT * REPLACE (embedding::DOUBLE[] AS embedding)
FROM vector_records
WHERE len([v FOR v IN embedding IF isfinite(v)]) = 384 AND len(embedding) = 384
    AND len([v FOR v IN embedding IF v != 0]) > 0
