WITH cut AS (
    SELECT record_id,
           [regexp_replace(piece, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g')
            FOR piece IN regexp_extract_all(body, '(?s).*?[.!?][ \t\n\r]|.+')
            IF regexp_matches(piece, '[^ \t\n\r]')] AS pieces
    FROM vector_records WHERE kind = 'document'
)
SELECT *, len(regexp_extract_all(chunk_text, '[^ \t\n\r]+'))::INT AS n_tokens,
       printf('{"doc":%d,"idx":%d,"palabras":%d}', record_id, chunk_index, n_tokens) AS metadata
FROM (SELECT record_id, (generate_subscripts(pieces, 1) - 1)::INT AS chunk_index, unnest(pieces) AS chunk_text FROM cut)
