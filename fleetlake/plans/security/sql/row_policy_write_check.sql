SELECT DISTINCT change_id, order_id, op, actor_id,
       CASE WHEN actor_id IS NULL THEN 'no_actor'
            WHEN op = 'U' AND coalesce(old_customer_id != actor_id, true) THEN 'foreign_row'
            WHEN coalesce(new_customer_id != actor_id, true) THEN 'foreign_result' END AS reason
FROM order_changes
WHERE target_table = 'shop_orders' AND op IN ('I', 'U') AND reason IS NOT NULL
