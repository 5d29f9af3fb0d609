SELECT change_id, order_id, actor_id, commit_ts, status,
       CASE WHEN NOT is_legal THEN 'illegal_status'
            WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = requests.order_id) THEN 'unknown_order'
            WHEN row_number() OVER (
                PARTITION BY order_id, is_legal ORDER BY commit_ts DESC, node DESC, change_id DESC) = 1
            THEN 'applied' ELSE 'superseded' END AS outcome
FROM (
    SELECT DISTINCT *, lower(trim(new_status, ' ')) AS status,
           coalesce(status IN ('pendiente', 'confirmado', 'enviado', 'entregado', 'cancelado'), false) AS is_legal
    FROM order_changes WHERE target_table = 'shop_orders' AND op = 'U'
) AS requests
