WITH images AS (
    SELECT DISTINCT change_id, target_table, op, actor_id, commit_ts,
           printf('{"order_id":%s,"customer_id":%s,"status":%s,"total":%s}',
                  coalesce(order_id::VARCHAR, 'null'),
                  coalesce(if(op = 'D', old_customer_id, new_customer_id)::VARCHAR, 'null'),
                  coalesce(to_json(if(op = 'D', old_status, new_status))::VARCHAR, 'null'),
                  coalesce(if(op = 'D', old_total, new_total)::VARCHAR, 'null')) AS image
    FROM order_changes WHERE op IN ('I', 'U', 'D')
)
SELECT * EXCLUDE (image), if(op = 'D', image, NULL) AS old_json, if(op = 'D', NULL, image) AS new_json FROM images
