SELECT vehicle_id, trace_id, ts, lon, lat, speed_kmh,
       lon > -3.72 AND lon < -3.68 AND lat > 40.41 AND lat < 40.43 AS in_fence
FROM ({{vehicle_fixes}})
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, trace_id DESC) = 1
