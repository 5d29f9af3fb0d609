SELECT *, if(violations = 0, 'PASS', 'FAIL') AS result
FROM (
    SELECT 'customer', 'null_name', count(*), count(*) FILTER (c_name IS NULL) FROM customer
    UNION ALL
    SELECT 'customer', 'repeated_name', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(c_name) OVER (PARTITION BY c_name) AS copies FROM customer)
    UNION ALL
    SELECT 'part', 'negative_price', count(*), count(*) FILTER (p_retailprice < 0) FROM part
    UNION ALL
    SELECT 'orders', 'null_total', count(*), count(*) FILTER (coalesce(isnan(o_totalprice), true)) FROM orders
    UNION ALL
    SELECT 'orders', 'bad_status', count(*), count(*) FILTER (coalesce(o_orderstatus, '') NOT IN ('O', 'F', 'P'))
    FROM orders
    UNION ALL
    SELECT 'orders', 'orphan_customer', count(*), count(*) - count(c_custkey)
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey
    UNION ALL
    SELECT 'lineitem', 'orphan_order', count(*), count(*) - count(o_orderkey)
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
    UNION ALL
    SELECT 'lineitem', 'orphan_part', count(*), count(*) - count(p_partkey)
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey
    UNION ALL
    SELECT 'lineitem', 'bad_quantity', count(*), count(*) FILTER (coalesce(isnan(l_quantity) OR l_quantity <= 0, true))
    FROM lineitem
    UNION ALL
    SELECT 'lineitem', 'repeated_line', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(l_linenumber) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies FROM lineitem)
) AS checks (table_name, check_name, row_count, violations)
