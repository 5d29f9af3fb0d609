SELECT *
FROM gps_traces
WHERE vehicle_id IS NOT NULL AND isfinite(lon + lat) AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
