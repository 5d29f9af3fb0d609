SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, order_id DESC)::INT AS place,
       order_id, created_at, status, total
FROM shop_orders
QUALIFY place <= 10
