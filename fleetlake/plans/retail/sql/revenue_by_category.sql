SELECT p_type AS category, count(*) AS line_count, count(DISTINCT o_orderkey) AS order_count,
       sum(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS revenue,
       count(*) FILTER (o_orderstatus = 'P' AND isfinite(p_retailprice) AND p_retailprice > 50) AS paid_lines_over_50
FROM lineitem
JOIN part ON p_partkey = l_partkey
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
GROUP BY ALL
