WITH stacked (table_name, id, amount, dated) AS (
    SELECT 'customer', c_custkey, c_acctbal, NULL::TIMESTAMP FROM customer
    UNION ALL SELECT 'part', p_partkey, p_retailprice, NULL FROM part
    UNION ALL SELECT 'orders', o_orderkey, o_totalprice, o_orderdate FROM orders
    UNION ALL SELECT 'lineitem', NULL, l_extendedprice, l_shipdate FROM lineitem
    UNION ALL SELECT 'shop_orders', order_id, total, created_at FROM shop_orders
)
SELECT table_name, count(stacked.table_name) AS row_count,
       if(table_name = 'lineitem', NULL, coalesce(max(id) + 1, 1)) AS next_id,
       sum(CASE WHEN isfinite(amount) THEN amount::VARCHAR::DECIMAL(20, 2) END)::DECIMAL(20, 2) AS amount_sum,
       max(dated) AS newest_at
FROM unnest(['customer', 'part', 'orders', 'lineitem', 'shop_orders']) AS names (table_name)
LEFT JOIN stacked USING (table_name)
GROUP BY table_name
