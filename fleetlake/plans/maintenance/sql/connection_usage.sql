WITH limits AS (
    SELECT instance, s.setting::DOUBLE AS allowed
    FROM instance_catalogs, unnest(setting_list) AS settings (s)
    WHERE s.setting_name = 'max_connections' AND regexp_full_match(s.setting, '0*[1-9]\d*')
)
SELECT instance, db_name, state, count(*) AS connections, max(age_s) AS max_age_s,
       100 * count(*) / max(allowed) AS limit_pct
FROM ({{current_sessions}}) LEFT JOIN limits USING (instance)
GROUP BY ALL
