SELECT now.instance, now.metric, now.labels, now.ts, sum(step ORDER BY steps.ts) AS increase,
       increase / epoch(now.ts - min(previous_ts)) AS rate
FROM counters AS now
JOIN (
    SELECT *, lag(ts) OVER series AS previous_ts,
           if(sample_value < lag(sample_value) OVER series, sample_value, sample_value - lag(sample_value) OVER series)
               AS step
    FROM counters
    WINDOW series AS (PARTITION BY instance, metric, labels ORDER BY ts)
) AS steps
    ON steps.instance = now.instance AND steps.metric = now.metric AND steps.labels = now.labels
    AND previous_ts > now.ts - INTERVAL 5 MINUTE AND steps.ts <= now.ts
GROUP BY now.instance, now.metric, now.labels, now.ts
