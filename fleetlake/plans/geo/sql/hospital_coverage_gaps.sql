WITH discs AS ({{hospital_discs}}),
nearest AS (
    SELECT e.*, lon, lat, radius,
           greatest(0, least(1, ((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1))
                                / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0)))
               AS along
    FROM ({{feature_edges}}) e, discs WHERE e.layer = 'zone'
),
reached AS (
    SELECT feature_id FROM nearest
    WHERE sqrt((lon - x1 - along * (x2 - x1)) ^ 2 + (lat - y1 - along * (y2 - y1)) ^ 2) <= radius
    UNION
    SELECT zone_id FROM ({{points_in_zones}}) SEMI JOIN discs USING (feature_id)
)
SELECT feature_id, feature_name, city, population,
       row_number() OVER (ORDER BY population DESC NULLS LAST, feature_id) AS place
FROM ({{usable_features}}) ANTI JOIN reached USING (feature_id)
WHERE layer = 'zone' AND category = 'barrio'
