WITH sums AS (
    SELECT feature_id, layer, sum({{great_circle_km}}) AS length_km, sum(twice) / 2 AS area,
           x0 + sum((x1 + x2 - 2 * x0) * twice) / (6 * area) AS cx,
           y0 + sum((y1 + y2 - 2 * y0) * twice) / (6 * area) AS cy,
           layer = 'zone' AND abs(area) >= 1e-12 AS has_area
    FROM (SELECT *, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS twice FROM ({{feature_edges}}))
    GROUP BY feature_id, layer, x0, y0
)
SELECT feature_id, layer, length_km,
       CASE WHEN has_area THEN abs(area) * (6371 * pi() / 180) ^ 2 * cos(radians(cy))
            WHEN layer = 'zone' THEN 0 END AS area_km2,
       if(has_area, cx, NULL) AS centroid_lon, if(has_area, cy, NULL) AS centroid_lat
FROM sums
