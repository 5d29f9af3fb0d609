WITH groups AS (
    SELECT CASE grouping(category, city) WHEN 1 THEN 'category' WHEN 2 THEN 'city' ELSE 'all' END AS dimension,
           coalesce(category, city) AS name, count(*) AS pois, avg(rating) FILTER (rating BETWEEN 0 AND 5) AS avg_rating
    FROM geo_features WHERE layer = 'poi'
    GROUP BY GROUPING SETS ((), (category), (city))
)
SELECT dimension, if(dimension = 'all', 'all', name) AS member, pois, avg_rating
FROM groups
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY pois DESC, name NULLS LAST) <= 5
