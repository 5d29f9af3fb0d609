SELECT o_orderkey, c_name, o_orderstatus, o_totalprice, o_orderdate, count(*) AS line_count
FROM orders JOIN customer ON c_custkey = o_custkey JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_orderdate >= (SELECT max(o_orderdate) FROM orders) - INTERVAL 30 DAY
GROUP BY ALL
