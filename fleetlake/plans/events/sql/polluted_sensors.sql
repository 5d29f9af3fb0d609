SELECT code, city, lon, lat, count(*) AS readings, avg(pm25) AS avg_pm25, max(pm25) AS max_pm25,
       avg(temperature) AS avg_temperature
FROM ({{placed_readings}})
GROUP BY ALL
HAVING avg_pm25 > 25
