SELECT order_id, customer_id, created_at, status, total
FROM shop_orders
ORDER BY created_at DESC, order_id DESC
LIMIT 20
