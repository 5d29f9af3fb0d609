WITH lines AS (
    SELECT *, coalesce(starts_with(line_text, chr(9))
                       AND lag(line_no) OVER (PARTITION BY instance, file_path ORDER BY line_no) = line_no - 1, false)
                  AS continues,
           regexp_extract(
               message, '(?s)^duration: (\d+(?:\.\d+)?) ms  (?:statement|execute [^:]*): (.*)',
               ['ms', 'sql']) AS timed
    FROM ({{parsed_server_lines}})
),
executions AS (
    SELECT instance, max(logged_at) AS logged_at, max(timed.ms) FILTER (log_level = 'LOG' AND timed.ms != '') AS ms,
           string_agg(if(continues, line_text, timed.sql), '' ORDER BY line_no) AS statement
    FROM (
        SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY instance, file_path ORDER BY line_no) AS nth
        FROM lines
    )
    GROUP BY instance, file_path, nth
)
SELECT lower(trim(regexp_replace(regexp_replace(
           regexp_replace(left(statement, length(statement) - length(unclosed)), '''([^'']|'''')*''', '?', 'g')
           || unclosed, '\d+(\.\d+)?', '?', 'g'), '[ \t]+', ' ', 'g'),
           ' ')) AS statement_shape,
       count(*) AS executions, count(DISTINCT instance) AS instances, sum(ms::DOUBLE) AS total_ms,
       avg(ms::DOUBLE) AS mean_ms, max(ms::DOUBLE) AS max_ms, max(logged_at) AS last_seen
FROM (
    SELECT *, if(len(string_split(statement, '''')) % 2 = 0,
                 regexp_extract(statement, '(''[^'']*'')*''[^'']*$'), '') AS unclosed
    FROM executions
)
WHERE ms IS NOT NULL
GROUP BY ALL
