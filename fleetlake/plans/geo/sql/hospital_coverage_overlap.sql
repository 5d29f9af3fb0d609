WITH discs AS ({{hospital_discs}}),
pairs AS (
    SELECT a.feature_id AS hospital_a, b.feature_id AS hospital_b, a.radius AS r, b.radius AS s,
           sqrt((a.lon - b.lon) ^ 2 + (a.lat - b.lat) ^ 2) AS d, (a.lat + b.lat) / 2 AS mid_lat
    FROM discs a JOIN discs b ON a.feature_id < b.feature_id
    WHERE d < r + s
)
SELECT hospital_a, hospital_b,
       CASE WHEN d <= abs(r - s) THEN pi() * least(r, s) ^ 2
            ELSE r ^ 2 * acos(greatest(-1, least(1, (d ^ 2 + r ^ 2 - s ^ 2) / (2 * d * r))))
               + s ^ 2 * acos(greatest(-1, least(1, (d ^ 2 + s ^ 2 - r ^ 2) / (2 * d * s))))
               - sqrt(greatest(0, (r + s - d) * (d + r - s) * (d - r + s) * (d + r + s))) / 2
       END * (6371 * pi() / 180) ^ 2 * cos(radians(mid_lat)) AS overlap_km2
FROM pairs
