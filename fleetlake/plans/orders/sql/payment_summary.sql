SELECT status, paid ->> '$.pasarela' AS gateway, paid ->> '$.moneda' AS currency, count(*) AS order_count,
       count(amount) AS with_amount, avg(amount) AS avg_amount, sum(total)::DECIMAL(20, 2) AS total_sum
FROM (
    SELECT *, CASE WHEN json_type(paid, '$.importe') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     OR regexp_full_match(paid ->> '$.importe', '-?\d+(\.\d+)?')
                   THEN (paid ->> '$.importe')::DOUBLE END AS amount
    FROM ({{parsed_orders}})
)
GROUP BY ALL
