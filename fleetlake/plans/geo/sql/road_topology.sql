WITH ends AS (
    SELECT feature_id, side, floor(shape[side].lon * 10000 + 0.5) AS x, floor(shape[side].lat * 10000 + 0.5) AS y,
           dense_rank() OVER (ORDER BY x, y) AS node, count(*) OVER (PARTITION BY x, y) AS degree
    FROM ({{usable_features}}), unnest([1, -1]) AS sides (side)
    WHERE layer = 'road'
)
SELECT feature_id, s.node AS source_node, t.node AS target_node, s.degree AS source_degree, t.degree AS target_degree
FROM ends s JOIN ends t USING (feature_id)
WHERE s.side = 1 AND t.side = -1
