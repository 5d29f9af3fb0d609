SELECT row_number() OVER (ORDER BY created_at DESC, order_id DESC) AS row_no,
       order_id, customer_id, created_at, status, total
FROM shop_orders
