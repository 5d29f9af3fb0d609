WITH changes AS (
    SELECT *, count(*) FILTER (op = 'T') OVER (ORDER BY commit_ts, node, change_id) AS truncates
    FROM (SELECT DISTINCT * FROM order_changes WHERE target_table = 'shop_orders')
),
sequenced AS (
    SELECT *, lag({op: op, customer_id: new_customer_id, status: new_status, total: new_total})
                  OVER (PARTITION BY order_id, truncates ORDER BY commit_ts, node, change_id) AS previous
    FROM changes WHERE op IN ('I', 'U', 'D') AND order_id IS NOT NULL
),
met AS (
    SELECT s.*, CASE WHEN previous.op != 'D' THEN previous
                     WHEN previous IS NULL AND truncates = 0 AND o.order_id IS NOT NULL
                     THEN {op: 'I', customer_id: o.customer_id, status: o.status, total: o.total} END AS here
    FROM sequenced s LEFT JOIN shop_orders o ON o.order_id = s.order_id
)
SELECT change_id, order_id, node, commit_ts,
       CASE WHEN here IS NULL THEN CASE op WHEN 'U' THEN 'update_missing' WHEN 'D' THEN 'delete_missing' END
            WHEN op = 'I' THEN 'insert_exists'
            WHEN op = 'U' AND (here.customer_id, here.status, here.total)
                IS DISTINCT FROM (old_customer_id, old_status, old_total) THEN 'update_differs' END AS conflict_type,
       here.status AS local_status, here.total AS local_total, new_status AS remote_status, new_total AS remote_total
FROM met
WHERE conflict_type IS NOT NULL
