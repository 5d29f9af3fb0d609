WITH changes AS (SELECT DISTINCT * FROM order_changes WHERE target_table = 'shop_orders'),
scenarios AS (SELECT unnest(['extract', 'copied', 'synced']) AS scenario),
applied AS (
    SELECT * FROM scenarios, changes
    WHERE scenario = 'synced'
       OR scenario = 'copied' AND commit_ts <= (SELECT max(commit_ts) FROM changes) - INTERVAL 10 MINUTE
),
measured AS (
    SELECT scenario AS stage, (SELECT count(*) FROM applied a WHERE a.scenario = s.scenario) AS changes_read,
           count(order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
           coalesce(sum(total), 0)::DECIMAL(20, 2) AS total_sum, avg(total) AS total_avg,
           min(total) AS total_min, max(total) AS total_max, coalesce(max(order_id) + 1, 1) AS next_id
    FROM scenarios s LEFT JOIN ({{replayed_rows}}) USING (scenario)
    GROUP BY s.scenario
)
SELECT m.*, m.order_count = live.order_count AND m.total_sum = live.total_sum AS matches_source
FROM measured m, measured live
WHERE live.stage = 'synced'
