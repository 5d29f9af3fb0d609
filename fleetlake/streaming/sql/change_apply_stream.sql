WITH scenarios AS (SELECT 'replica' AS scenario), applied AS (SELECT * FROM scenarios, order_changes)
SELECT * EXCLUDE (scenario) FROM ({{replayed_rows}})
