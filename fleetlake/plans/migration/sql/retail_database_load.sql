WITH c AS (
    SELECT c_custkey AS id, c_acctbal AS amount, if(c_name IS NULL, 'bad_value', 'loaded') AS outcome FROM customer
),
p AS (
    SELECT p_partkey AS id, p_retailprice AS amount,
           if(p_name IS NOT NULL AND isfinite(amount) AND amount >= 0, 'loaded', 'bad_value') AS outcome
    FROM part
),
o AS (
    SELECT o_orderkey AS id, o_totalprice AS amount,
           CASE WHEN (isfinite(o_totalprice) AND o_totalprice >= 0 AND o_orderstatus IN ('O', 'F', 'P')) IS NOT TRUE
                    THEN 'bad_value'
                WHEN c.id IS NULL THEN 'no_parent'
                WHEN c.outcome != 'loaded' THEN 'parent_rejected' ELSE 'loaded' END AS outcome
    FROM orders LEFT JOIN c ON c.id = o_custkey
),
l AS (
    SELECT l_orderkey AS id, l_extendedprice AS amount,
           CASE WHEN (isfinite(l_extendedprice) AND l_extendedprice >= 0 AND isfinite(l_quantity) AND l_quantity > 0)
                    IS NOT TRUE THEN 'bad_value'
                WHEN o.id IS NULL OR p.id IS NULL THEN 'no_parent'
                WHEN o.outcome != 'loaded' OR p.outcome != 'loaded' THEN 'parent_rejected' ELSE 'loaded' END AS outcome
    FROM lineitem LEFT JOIN o ON o.id = l_orderkey LEFT JOIN p ON p.id = l_partkey
)
SELECT table_name, outcome, count(*) AS row_count, max(id) AS max_id, sum(amount) FILTER (isfinite(amount)) AS amount
FROM (
    SELECT 'customer' AS table_name, * FROM c UNION ALL SELECT 'part', * FROM p
    UNION ALL SELECT 'orders', * FROM o UNION ALL SELECT 'lineitem', * FROM l
)
GROUP BY table_name, outcome
