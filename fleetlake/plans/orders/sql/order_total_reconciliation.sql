SELECT order_id, coalesce(len(order_lines), 0)::INT AS line_count,
       coalesce(list_sum([l.quantity * l.unit_price FOR l IN order_lines]), 0)::DECIMAL(20, 2) AS lines_sum,
       total, (total - (lines_sum - discount))::DECIMAL(20, 2) AS difference
FROM shop_orders
WHERE difference != 0
