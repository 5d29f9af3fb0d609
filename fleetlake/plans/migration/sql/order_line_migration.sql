SELECT order_id, line_no::INT AS line_no, l.sku, l.quantity, l.unit_price,
       (l.quantity * l.unit_price)::DECIMAL(20, 2) AS subtotal
FROM (SELECT order_id, generate_subscripts(order_lines, 1) AS line_no, unnest(order_lines) AS l FROM shop_orders)
WHERE l IS NOT NULL
