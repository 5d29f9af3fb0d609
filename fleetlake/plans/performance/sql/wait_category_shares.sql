SELECT instance, category, own AS ticks, 100 * own / nullif(sum(own) OVER (PARTITION BY instance), 0) AS pct
FROM ({{ticks_by_category}})
