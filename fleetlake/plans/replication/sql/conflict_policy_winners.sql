WITH writes AS (
    SELECT *, row_number() OVER (PARTITION BY target_table, order_id ORDER BY commit_ts, node, change_id) AS nth
    FROM (SELECT DISTINCT * FROM order_changes WHERE op IN ('I', 'U', 'D') AND order_id IS NOT NULL)
),
views AS (
    SELECT own.change_id AS local_change_id, other.change_id AS remote_change_id, policy, target_table, order_id,
           own.node,
           CASE policy WHEN 'last_update_wins' THEN greatest(own.nth, other.nth)
                       WHEN 'first_update_wins' THEN least(own.nth, other.nth)
                       WHEN 'apply_remote' THEN other.nth ELSE own.nth END AS nth
    FROM writes own JOIN writes other USING (target_table, order_id),
         unnest(['last_update_wins', 'first_update_wins', 'apply_remote', 'keep_local']) AS policies (policy)
    WHERE abs(own.nth - other.nth) = 1 AND own.node != other.node
      AND coalesce(
          if(own.nth < other.nth, own.replicated_at > other.commit_ts, other.replicated_at > own.commit_ts), true)
)
SELECT v.* EXCLUDE (nth), w.change_id AS winner_change_id, w.op AS winner_op,
       w.new_status AS winner_status, w.new_total AS winner_total
FROM views v JOIN writes w USING (target_table, order_id, nth)
