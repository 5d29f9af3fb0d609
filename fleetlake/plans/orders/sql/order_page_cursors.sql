SELECT (row_no + 19) // 20 AS page_no, count(*)::INT AS order_count, arg_min(order_id, row_no) AS first_order_id,
       arg_max(created_at, row_no) AS last_created_at, arg_max(order_id, row_no) AS last_order_id
FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC, order_id DESC) AS row_no FROM shop_orders)
GROUP BY ALL
