WITH edges AS (
    SELECT *, least(x1, x2) AS west, greatest(x1, x2) AS east, least(y1, y2) AS south, greatest(y1, y2) AS north,
           x2 - x1 AS dx, y2 - y1 AS dy
    FROM ({{feature_edges}})
)
SELECT r.feature_id AS route_id, z.feature_id AS zone_id
FROM edges r JOIN edges z ON r.west <= z.east AND z.west <= r.east AND r.south <= z.north AND z.south <= r.north
WHERE r.layer = 'route' AND z.layer = 'zone'
  AND sign(r.dx * (z.y1 - r.y1) - r.dy * (z.x1 - r.x1)) * sign(r.dx * (z.y2 - r.y1) - r.dy * (z.x2 - r.x1)) <= 0
  AND sign(z.dx * (r.y1 - z.y1) - z.dy * (r.x1 - z.x1)) * sign(z.dx * (r.y2 - z.y1) - z.dy * (r.x2 - z.x1)) <= 0
UNION
SELECT feature_id, zone_id FROM ({{points_in_zones}}) WHERE layer = 'route'
