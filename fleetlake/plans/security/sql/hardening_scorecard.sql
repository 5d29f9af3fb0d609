SELECT instance, coalesce(results.category, 'all') AS category, count(*) FILTER (result = 'PASS') AS passed,
       count(*) FILTER (result = 'WARN') AS warned, count(*) FILTER (result = 'FAIL') AS failed, count(*) AS controls,
       100 * passed / controls AS score_pct,
       CASE WHEN failed > 0 THEN 'REVISAR' WHEN warned > 0 THEN 'MEJORAR' ELSE 'OK' END AS verdict
FROM (({{hardening_setting_checks}}) UNION ALL ({{hardening_access_checks}})) AS results
GROUP BY instance, ROLLUP (results.category)
