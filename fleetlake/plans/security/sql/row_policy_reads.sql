SELECT principal, region, count(*) AS order_count, count(DISTINCT customer_id) AS customers,
       sum(total)::DECIMAL(20, 2) AS total_sum
FROM ({{parsed_orders}}), unnest(['admin', 'client:' || customer_id, 'agente_norte', 'agente_sur']) AS p (principal)
WHERE CASE principal WHEN 'agente_norte' THEN region IN ('Norte', 'Este') AND status != 'cancelado'
                     WHEN 'agente_sur' THEN region IN ('Sur', 'Oeste') AND status != 'cancelado' ELSE true END
GROUP BY ALL
