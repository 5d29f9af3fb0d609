WITH pairs AS (
    SELECT vehicle_id, feature_id, v.lon AS x1, v.lat AS y1, p.lon AS x2, p.lat AS y2,
           ({{great_circle_km}}) AS distance_km
    FROM ({{vehicle_geofence_stream}}) v, ({{usable_features}}) p
    WHERE layer = 'poi' AND category = 'restaurante' AND is_active
)
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY round(distance_km, 6), feature_id)::INT AS place,
       feature_id, distance_km
FROM pairs
QUALIFY place <= 5
