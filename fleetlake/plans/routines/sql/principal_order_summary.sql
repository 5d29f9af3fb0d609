WITH principals AS (
    SELECT DISTINCT actor_id,
           coalesce('client:' || actor_id, CASE node WHEN 'n1' THEN 'admin' WHEN 'n2' THEN 'agente_norte'
                                                     WHEN 'n3' THEN 'agente_sur' ELSE 'unknown' END) AS principal
    FROM order_changes
    WHERE target_table = 'shop_orders'
)
SELECT principal, count(order_id) AS visible_orders, count(order_id) FILTER (status = 'pendiente') AS orders_in_status,
       (sum(total) FILTER (status = 'pendiente'))::DECIMAL(20, 2) AS total_in_status
FROM principals LEFT JOIN ({{parsed_orders}})
    ON CASE principal WHEN 'admin' THEN true
                      WHEN 'agente_norte' THEN region IN ('Norte', 'Este') AND status != 'cancelado'
                      WHEN 'agente_sur' THEN region IN ('Sur', 'Oeste') AND status != 'cancelado'
                      ELSE customer_id = actor_id END
GROUP BY principal
