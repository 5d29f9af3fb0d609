-- The zones that hold the first vertex of each feature strictly inside.
SELECT e.feature_id AS zone_id, p.feature_id, p.layer, p.category
FROM ({{feature_edges}}) e JOIN ({{usable_features}}) p ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
WHERE e.layer = 'zone'
GROUP BY ALL
HAVING count(*) FILTER ((y1 > lat) != (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
   AND NOT bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1) AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
