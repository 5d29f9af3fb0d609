WITH sizes AS (SELECT * FROM ({{finite_samples}}) WHERE metric = 'pg_database_size_bytes')
SELECT instance, labels, today.ts, today.sample_value AS size_bytes, max(earlier.ts) AS earlier_ts,
       today.sample_value - arg_max(earlier.sample_value, earlier.ts) AS growth_bytes
FROM sizes today JOIN sizes earlier USING (instance, labels)
WHERE earlier.ts <= today.ts - INTERVAL 24 HOUR AND earlier.ts > today.ts - INTERVAL 24 HOUR - INTERVAL 5 MINUTE
GROUP BY instance, labels, today.ts, today.sample_value
