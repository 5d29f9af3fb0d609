SELECT year(created_at)::INT AS order_year, quarter(created_at)::INT AS order_quarter, status, count(*) AS order_count,
       sum(total)::DECIMAL(20, 2) AS total_sum, min(created_at) AS first_created, max(created_at) AS last_created,
       count(*) FILTER (quarter(created_at + INTERVAL 1 DAY) != quarter(created_at)) AS last_day_orders
FROM shop_orders
GROUP BY ALL
