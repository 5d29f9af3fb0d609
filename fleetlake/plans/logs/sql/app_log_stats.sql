WITH groups AS (
    SELECT CASE grouping(log_level, environment, application)
               WHEN 3 THEN 'level' WHEN 5 THEN 'environment' WHEN 6 THEN 'application' ELSE 'all' END AS dimension,
           coalesce(log_level, environment, application) AS name, count(*) AS records,
           avg(response_ms) AS avg_ms, min(response_ms) AS min_ms, max(response_ms) AS max_ms
    FROM app_logs
    GROUP BY GROUPING SETS ((), (log_level), (environment), (application))
)
SELECT dimension, if(dimension = 'all', 'all', name) AS member, records,
       100 * records / nullif((SELECT count(*) FROM app_logs), 0) AS pct, avg_ms, min_ms, max_ms
FROM groups
QUALIFY dimension != 'application'
     OR row_number() OVER (PARTITION BY dimension ORDER BY records DESC, name NULLS LAST) <= 5
