WITH nodes (viewer) AS (VALUES ('n1'), ('n2'), ('n3')),
changes AS (
    SELECT *, dense_rank() OVER (ORDER BY commit_ts, node, change_id) AS place
    FROM (SELECT DISTINCT * FROM order_changes WHERE target_table = 'shop_orders')
),
seen AS (
    SELECT * FROM changes JOIN nodes ON node = viewer OR replicated_at <= (SELECT max(commit_ts) FROM changes)
),
versions AS (
    SELECT viewer, order_id, 0 AS place, 'I' AS op, customer_id, status, total FROM shop_orders, nodes
    UNION ALL
    SELECT viewer, order_id, place, op, new_customer_id, new_status, new_total
    FROM seen WHERE op IN ('I', 'U', 'D') AND order_id IS NOT NULL
),
held AS (
    SELECT * FROM (FROM versions QUALIFY place = max(place) OVER (PARTITION BY viewer, order_id)) AS latest
    WHERE op != 'D' AND NOT EXISTS (FROM seen WHERE op = 'T' AND viewer = latest.viewer AND place > latest.place)
),
disputed AS (
    SELECT order_id FROM held GROUP BY order_id
    HAVING count(*) < 3 OR count(DISTINCT (customer_id, status, total)) > 1
)
SELECT order_id, viewer AS node, op IS NOT NULL AS is_present, customer_id, status, total
FROM (FROM disputed, nodes) LEFT JOIN held USING (order_id, viewer)
