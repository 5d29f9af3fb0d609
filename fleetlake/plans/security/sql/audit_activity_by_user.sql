WITH audited AS ({{audit_entries}})
SELECT instance, user_name, operation, count(*) AS operations, max(logged_at) AS last_at
FROM audited
WHERE logged_at > (SELECT max(logged_at) FROM audited) - INTERVAL 24 HOUR
GROUP BY ALL
