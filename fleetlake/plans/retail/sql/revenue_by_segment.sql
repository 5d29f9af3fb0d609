SELECT c_mktsegment AS segment, count(*) AS order_count, sum(price) AS revenue,
       avg(price) AS avg_ticket, min(price) AS min_ticket, max(price) AS max_ticket
FROM (SELECT o_custkey, CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS price FROM orders)
JOIN customer ON c_custkey = o_custkey
GROUP BY ALL
