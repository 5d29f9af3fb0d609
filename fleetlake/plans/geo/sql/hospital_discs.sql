SELECT feature_id, lon, lat, [0.005, 0.02, 0.05][care_level]::DOUBLE AS radius
FROM ({{usable_features}})
WHERE layer = 'hospital' AND care_level IN (1, 2, 3)
