WITH retrieved AS (
    SELECT *, row_number() OVER (PARTITION BY search_id, kind ORDER BY round(similarity, 6) DESC, record_id) AS place,
           similarity::DECIMAL(6, 3)::VARCHAR AS relevance
    FROM ({{search_pairs}}) WHERE kind IN ('chunk', 'faq')
    QUALIFY place <= if(kind = 'chunk', 3, 2)
),
contexts AS (
    SELECT search_id, string_agg(
        if(kind = 'chunk', '[Fragmento ' || place || ' — relevancia ' || relevance || ']' || chr(10),
           '[FAQ — relevancia ' || relevance || ']' || chr(10) || 'P: ' || title || chr(10) || 'R: ')
        || coalesce(body, ''),
        chr(10) || chr(10) ORDER BY kind, place) AS context
    FROM retrieved GROUP BY search_id
)
SELECT record_id AS search_id, title AS question, coalesce(context, '') AS context
FROM ({{usable_records}}) LEFT JOIN contexts ON contexts.search_id = record_id
WHERE kind = 'search'
