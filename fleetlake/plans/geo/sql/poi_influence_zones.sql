SELECT feature_id, 'zona_influencia' AS category,
       [lon + 500 / 111320 * cos(2 * pi() * (k % 32) / 32) FOR k IN range(33)] AS ring_lon,
       [lat + 500 / 111320 * sin(2 * pi() * (k % 32) / 32) FOR k IN range(33)] AS ring_lat
FROM ({{usable_features}})
WHERE layer = 'poi'
