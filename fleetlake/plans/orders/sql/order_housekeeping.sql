SELECT order_id, outcome, CASE outcome WHEN 'processed' THEN 'procesado' WHEN 'kept' THEN status END AS new_status,
       CASE WHEN outcome = 'processed'
            THEN (row_number() OVER (PARTITION BY outcome ORDER BY created_at, order_id) + 999) // 1000 END AS batch_no
FROM (
    SELECT *, CASE WHEN status = 'cancelado' AND created_at < max(created_at) OVER () - INTERVAL 1 YEAR THEN 'purged'
                   WHEN status = 'pendiente' AND created_at < max(created_at) OVER () - INTERVAL 90 DAY THEN 'processed'
                   ELSE 'kept' END AS outcome
    FROM shop_orders
)
