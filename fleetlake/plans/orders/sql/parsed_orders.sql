-- Orders with their JSON columns parsed, or null where they are malformed.
SELECT *, CASE WHEN json_valid(payment) THEN payment::JSON END AS paid,
       CASE WHEN json_valid(ship_address) THEN ship_address::JSON END AS address,
       CASE WHEN json_type(paid, '$.region') = 'VARCHAR' THEN paid ->> '$.region' END AS region
FROM shop_orders
