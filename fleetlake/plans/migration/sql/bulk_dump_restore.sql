SELECT order_id, customer_id, status, total, created_at, payment, notes,
       array_to_string([
           coalesce(replace(replace(replace(replace(field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'),
               '\N')
           FOR field IN [order_id::VARCHAR, customer_id::VARCHAR, status, total::VARCHAR,
                         replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), payment, notes]
       ], chr(9)) AS dump_line
FROM shop_orders
