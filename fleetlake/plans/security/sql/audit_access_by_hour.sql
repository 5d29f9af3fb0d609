SELECT instance, hour(logged_at)::INT AS hour_of_day, count(*) AS operations,
       coalesce(string_agg(DISTINCT user_name, ', ' ORDER BY user_name), '') AS user_names
FROM ({{audit_entries}})
GROUP BY ALL
