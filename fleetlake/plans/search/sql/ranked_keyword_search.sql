WITH documents AS (
    SELECT record_id, regexp_extract_all(coalesce(body, ''), '[\p{L}\p{Nd}]+') AS runs, len(runs) AS length
    FROM vector_records WHERE kind = 'document'
),
totals AS (SELECT count(*) AS items, avg(length) AS mean_length FROM documents),
postings AS (
    SELECT record_id, length, term, count(*) AS frequency, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT record_id, length, lower(unnest(runs)) AS term FROM documents)
    GROUP BY record_id, length, term
),
asked AS (
    SELECT DISTINCT record_id AS search_id, lower(unnest(regexp_extract_all(title, '[\p{L}\p{Nd}]+'))) AS term
    FROM vector_records WHERE kind = 'search'
),
scored AS (
    SELECT search_id, record_id, count(*)::INT AS matched_terms,
           sum(ln(1 + (items - holders + 0.5) / (holders + 0.5)) * 2.2 * frequency
               / (frequency + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM asked JOIN postings USING (term), totals
    GROUP BY ALL
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, record_id)::INT AS place,
       record_id, matched_terms, score
FROM scored
QUALIFY place <= 8
