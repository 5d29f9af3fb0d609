SELECT floor(100 * lon + 0.5)::INT AS cell_x, floor(100 * lat + 0.5)::INT AS cell_y, count(*) AS readings,
       count(DISTINCT code) AS sensors, avg(pm25) AS avg_pm25
FROM ({{placed_readings}})
GROUP BY ALL
