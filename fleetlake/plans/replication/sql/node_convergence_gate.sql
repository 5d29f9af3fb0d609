WITH changes AS (SELECT DISTINCT * FROM order_changes WHERE target_table = 'shop_orders'),
scenarios AS (
    SELECT DISTINCT (commit_ts::DATE + 1)::TIMESTAMP AS checked_at, viewer, checked_at::VARCHAR || viewer AS scenario
    FROM changes, unnest(['n1', 'n2', 'n3']) AS nodes (viewer)
),
due AS (
    SELECT *, node = viewer OR coalesce(replicated_at < checked_at, false) AS seen
    FROM scenarios JOIN changes ON commit_ts < checked_at
),
applied AS (SELECT * FROM due WHERE seen),
held AS (SELECT scenario, count(*) AS orders, sum(total) AS amount FROM ({{replayed_rows}}) GROUP BY ALL),
awaited AS (SELECT scenario, count(*) AS changes, min(commit_ts) AS oldest FROM due WHERE NOT seen GROUP BY ALL),
checks AS (
    SELECT checked_at, viewer AS node, coalesce(orders, 0) AS order_count,
           coalesce(amount, 0)::DECIMAL(20, 2) AS total_sum,
           coalesce(changes, 0) AS pending, coalesce(epoch(checked_at - oldest), 0) AS lag_s
    FROM scenarios LEFT JOIN held USING (scenario) LEFT JOIN awaited USING (scenario)
)
SELECT *, count(DISTINCT (order_count, total_sum)) OVER (PARTITION BY checked_at) = 1 AS converged,
       converged AND lag_s < 2 AS ready
FROM checks
