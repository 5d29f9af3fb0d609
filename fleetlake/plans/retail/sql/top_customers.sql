SELECT row_number() OVER (ORDER BY spend DESC NULLS LAST, c_custkey)::INT AS place, *
FROM (
    SELECT c_custkey, c_name, count(*) AS order_count,
           sum(CASE WHEN isfinite(o_totalprice) THEN o_totalprice::VARCHAR::DECIMAL(20, 2) END)::DECIMAL(20, 2) AS spend
    FROM orders JOIN customer ON c_custkey = o_custkey
    WHERE o_orderstatus = 'P'
    GROUP BY ALL
)
QUALIFY place <= 5
