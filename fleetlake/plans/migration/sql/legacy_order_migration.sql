SELECT order_id, customer_id, status, total, created_at, active_flag = 1 AS active,
       CASE WHEN regexp_full_match(updated_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND updated_text NOT LIKE '0000%'
            THEN try_strptime(updated_text, '%Y-%m-%d %H:%M:%S') END AS updated_at,
       address ->> '$.ciudad' AS city, address ->> '$.cp' AS postcode, '****' || right(paid ->> '$.tarjeta', 4) AS card,
       CASE WHEN status NOT IN ('pendiente', 'confirmado', 'enviado', 'entregado', 'cancelado') THEN 'status'
            WHEN total < 0 THEN 'total' END AS reject_reason
FROM ({{parsed_orders}})
