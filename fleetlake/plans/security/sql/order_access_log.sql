WITH reads AS (
    SELECT DISTINCT change_id, commit_ts, old_status, actor_id,
           coalesce('client:' || actor_id, CASE node WHEN 'n1' THEN 'admin' WHEN 'n2' THEN 'agente_norte'
                                                     WHEN 'n3' THEN 'agente_sur' ELSE 'unknown' END) AS user_name
    FROM order_changes
    WHERE target_table = 'shop_orders'
)
SELECT change_id AS request_id, commit_ts AS accessed_at, user_name,
       'SELECT' AS operation, 'shop_orders' AS object_name,
       (SELECT count(*) FROM ({{parsed_orders}})
        WHERE coalesce(status = old_status, old_status IS NULL)
          AND CASE user_name WHEN 'admin' THEN true
                             WHEN 'agente_norte' THEN region IN ('Norte', 'Este') AND status != 'cancelado'
                             WHEN 'agente_sur' THEN region IN ('Sur', 'Oeste') AND status != 'cancelado'
                             ELSE customer_id = actor_id END) AS row_count
FROM reads
