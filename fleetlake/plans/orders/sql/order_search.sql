SELECT order_id, customer_id, created_at, status, total, payment
FROM ({{parsed_orders}})
WHERE status = 'pendiente' AND (paid ->> '$.moneda') = 'EUR'
