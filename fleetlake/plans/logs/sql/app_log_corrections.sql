WITH requests AS (
    SELECT DISTINCT *, trim(new_value, ' ' || chr(9) || chr(10) || chr(13)) AS trimmed,
           CASE field_name WHEN 'log_level' THEN upper(trimmed) WHEN 'environment' THEN lower(trimmed)
                           ELSE trimmed END AS wanted
    FROM log_corrections
),
judged AS (
    SELECT requests.*,
           CASE WHEN app_logs.log_id IS NULL THEN 'no_record'
                WHEN coalesce(field_name, '') NOT IN (
                    'log_level', 'message', 'application', 'environment', 'server_name', 'http_status') THEN 'bad_field'
                WHEN coalesce(wanted, '') = '' THEN 'empty'
                WHEN CASE field_name
                    WHEN 'log_level' THEN wanted IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')
                    WHEN 'environment' THEN wanted IN ('production', 'staging', 'development', 'testing')
                    WHEN 'http_status' THEN regexp_full_match(wanted, '[0-9]+') AND try_cast(wanted AS INT) IS NOT NULL
                    WHEN 'message' THEN true
                    ELSE length(wanted) <= 100 END THEN 'applied'
                ELSE 'bad_value' END AS outcome,
           CASE field_name WHEN 'log_level' THEN log_level WHEN 'message' THEN message
                           WHEN 'application' THEN application WHEN 'environment' THEN environment
                           WHEN 'server_name' THEN server_name
                           WHEN 'http_status' THEN http_status::VARCHAR END AS original
    FROM requests LEFT JOIN app_logs ON app_logs.log_id = requests.log_id
)
SELECT request_id, log_id, field_name, outcome,
       coalesce(arg_max(if(field_name = 'http_status', try_cast(wanted AS INT)::VARCHAR, wanted),
                        (requested_at, request_id))
                    FILTER (outcome = 'applied') OVER (PARTITION BY log_id, field_name), original) AS stored_value
FROM judged
