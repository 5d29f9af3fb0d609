WITH valid AS (
    SELECT order_id, new_customer_id AS customer_id, lower(trim(new_status, ' ')) AS status, new_total AS total,
           order_id IN (SELECT order_id FROM shop_orders) AS known,
           row_number() OVER (PARTITION BY order_id ORDER BY commit_ts, node, change_id) AS nth,
           count(*) OVER (PARTITION BY order_id) AS offers
    FROM (SELECT DISTINCT * FROM order_changes)
    WHERE target_table = 'shop_orders' AND op IN ('I', 'U') AND order_id IS NOT NULL AND new_customer_id IS NOT NULL
      AND new_total >= 0 AND status IN ('pendiente', 'confirmado', 'enviado', 'entregado', 'cancelado')
)
SELECT 'upsert' AS merge_mode, order_id, customer_id, status, total, if(known, 'updated', 'inserted') AS outcome
FROM valid WHERE nth = offers
UNION ALL
SELECT 'upsert', order_id, customer_id, status, total, 'kept' FROM shop_orders ANTI JOIN valid USING (order_id)
UNION ALL
SELECT 'keep_existing', order_id, customer_id, status, total, 'inserted' FROM valid WHERE nth = 1 AND NOT known
UNION ALL
SELECT 'keep_existing', order_id, customer_id, status, total, 'kept' FROM shop_orders
