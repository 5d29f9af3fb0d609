-- The air readings of the last 24 hours, each with its sensor.
SELECT code, city, lon, lat, pm25, temperature
FROM ({{distinct_events}})
JOIN (
    SELECT * FROM ({{usable_features}}) WHERE layer = 'sensor'
    QUALIFY feature_id = min(feature_id) OVER (PARTITION BY code)
) ON code = origin
WHERE event_type = 'lectura'
  AND created_at >= (SELECT max(created_at) FROM app_events WHERE event_type = 'lectura') - INTERVAL 24 HOUR
