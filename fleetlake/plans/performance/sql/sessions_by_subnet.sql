WITH clients AS (
    SELECT *, CASE WHEN regexp_full_match(client_addr, '\d{1,3}(\.\d{1,3}){3}')
                   THEN string_split(client_addr, '.')::INT[] END AS octets
    FROM ({{current_sessions}}) WHERE client_addr IS NOT NULL
)
SELECT prefix_bits,
       CASE WHEN list_max(octets) <= 255
            THEN array_to_string(octets[:3] || [if(prefix_bits = 32, octets[4], 0)], '.') || '/' || prefix_bits
            ELSE client_addr END AS subnet,
       count(*) AS sessions, count(DISTINCT instance) AS instances, min(backend_start) AS oldest_start
FROM clients, unnest([32, 24]) AS prefixes (prefix_bits)
GROUP BY ALL
