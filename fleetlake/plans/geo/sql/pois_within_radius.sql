SELECT feature_id, category, rating, ({{great_circle_km}}) AS distance_km, distance_km / 110 * 60 AS drive_minutes
FROM (SELECT *, -3.7038::DOUBLE AS x1, 40.4168::DOUBLE AS y1, lon AS x2, lat AS y2 FROM ({{usable_features}}) OFFSET 0)
WHERE layer = 'poi' AND distance_km <= 5
