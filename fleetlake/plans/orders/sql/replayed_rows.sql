-- The rows of the order tables in each scenario of `scenarios`, after the changes that `applied` lists for it.
SELECT scenario, target_table, order_id, customer_id, status, total, change_id AS last_change_id
FROM (
    SELECT * FROM (
        SELECT scenario, 'shop_orders' AS target_table, order_id, customer_id, status, total, 'I' AS op,
               '-infinity'::TIMESTAMP AS commit_ts, '' AS node, NULL::BIGINT AS change_id
        FROM shop_orders, scenarios
        UNION ALL
        SELECT scenario, target_table, order_id, new_customer_id, new_status, new_total, op, commit_ts, node, change_id
        FROM applied WHERE op IN ('I', 'U', 'D') AND order_id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY scenario, target_table, order_id ORDER BY commit_ts DESC, node DESC, change_id DESC) = 1
) AS latest
WHERE op != 'D' AND NOT EXISTS (
    SELECT 1 FROM applied t
    WHERE t.op = 'T' AND t.scenario = latest.scenario AND t.target_table = latest.target_table
      AND (t.commit_ts, t.node, t.change_id) > (latest.commit_ts, latest.node, coalesce(latest.change_id, 0))
)
