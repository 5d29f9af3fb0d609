SELECT order_id, customer_id, status, total, region
FROM ({{parsed_orders}})
WHERE region IN ('Norte', 'Este') AND status != 'cancelado'
