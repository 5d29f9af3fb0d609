SELECT row_number() OVER (ORDER BY units DESC NULLS LAST, p_partkey)::INT AS place, *
FROM (
    SELECT p_partkey, p_name,
           sum(l_quantity) FILTER (isfinite(l_quantity)) AS units,
           sum(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS revenue
    FROM lineitem JOIN part ON p_partkey = l_partkey
    GROUP BY ALL
)
QUALIFY place <= 10
