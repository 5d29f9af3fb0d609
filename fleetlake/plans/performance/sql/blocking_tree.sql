WITH RECURSIVE blocks AS (
    SELECT instance, captured_at, b.pid AS blocker, w.pid, w.user_name
    FROM session_samples w JOIN session_samples b USING (instance, captured_at)
    WHERE list_contains(w.blocked_by, b.pid)
),
paths AS (
    SELECT instance, captured_at, [pid] AS pids, user_name
    FROM session_samples
    SEMI JOIN (SELECT instance, captured_at, blocker AS pid FROM blocks) USING (instance, captured_at, pid)
    ANTI JOIN blocks USING (instance, captured_at, pid)
    UNION ALL
    SELECT instance, captured_at, list_append(pids, b.pid), b.user_name
    FROM paths JOIN blocks b USING (instance, captured_at)
    WHERE b.blocker = pids[-1] AND NOT list_contains(pids, b.pid) AND len(pids) <= 5
)
SELECT instance, captured_at, array_to_string(pids, '>') AS chain, pids[1] AS root_pid, pids[-1] AS pid,
       (len(pids) - 1)::INT AS depth, user_name
FROM paths
