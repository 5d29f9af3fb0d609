SELECT feature_id, feature_name, ({{great_circle_km}}) AS direct_km, length_km, length_km / 110 * 60 AS drive_minutes
FROM (
    SELECT *, lon AS x1, lat AS y1, shape[-1].lon AS x2, shape[-1].lat AS y2
    FROM ({{usable_features}}) WHERE layer = 'route'
)
JOIN ({{shape_measures}}) USING (feature_id)
