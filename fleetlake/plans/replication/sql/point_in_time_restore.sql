WITH scenarios AS (SELECT 'recovered' AS scenario),
applied AS (
    SELECT * FROM scenarios, order_changes
    WHERE commit_ts < (SELECT coalesce(max(commit_ts), 'infinity') FROM order_changes WHERE op = 'T')
)
SELECT * EXCLUDE (scenario) FROM ({{replayed_rows}})
