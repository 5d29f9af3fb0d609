SELECT *, hour(timezone('Europe/Madrid', timezone('UTC', logged_at)))::INT AS local_hour,
       isodow(logged_at) >= 6 AS weekend
FROM ({{audit_entries}})
WHERE weekend OR local_hour NOT BETWEEN 8 AND 20
