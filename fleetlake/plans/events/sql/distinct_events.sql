-- Each event once, with the numbers in its payload.
SELECT *, numbers[1] AS latency_ms, numbers[2] AS pm25, numbers[3] AS temperature,
       severity IN ('error', 'critical') AS is_error, max(created_at) OVER () AS as_of
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document,
           [CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR regexp_full_match(v ->> '$', '-?\d+(\.\d+)?')
                 THEN (v ->> '$')::DOUBLE END
            FOR v IN json_extract(document, ['$.latencia_ms', '$.pm25', '$.temperatura'])] AS numbers
    FROM app_events
)
