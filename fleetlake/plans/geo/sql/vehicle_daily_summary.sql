WITH legs AS (
    SELECT *, ts::DATE AS trip_date, if(isfinite(speed_kmh), speed_kmh, NULL) AS speed, lon AS x2, lat AS y2,
           lag(lon, 1, lon) OVER trip AS x1, lag(lat, 1, lat) OVER trip AS y1
    FROM ({{vehicle_fixes}})
    WINDOW trip AS (PARTITION BY vehicle_id, ts::DATE ORDER BY ts, trace_id)
)
SELECT vehicle_id, trip_date, count(*) AS fixes, min(ts) AS first_ts, max(ts) AS last_ts, avg(speed) AS avg_speed,
       max(speed) AS max_speed, sum({{great_circle_km}}) AS distance_km
FROM legs
GROUP BY ALL
