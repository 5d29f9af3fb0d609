SELECT instance, CASE WHEN wait_type IS NULL THEN 'CPU' WHEN wait_type = 'IO' THEN 'I/O' ELSE wait_type END AS category,
       sum(ticks)::BIGINT AS own
FROM session_samples
GROUP BY ALL
