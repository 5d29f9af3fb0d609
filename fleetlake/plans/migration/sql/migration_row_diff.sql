WITH scenarios AS (SELECT 'live' AS scenario),
applied AS (SELECT * FROM scenarios, order_changes WHERE target_table = 'shop_orders')
SELECT coalesce(s.order_id, t.order_id) AS order_id,
       CASE WHEN t.order_id IS NULL THEN 'only_source' WHEN s.order_id IS NULL THEN 'only_target'
            ELSE 'different' END AS difference,
       s.customer_id AS source_customer_id, s.status AS source_status, s.total AS source_total,
       t.customer_id AS target_customer_id, t.status AS target_status, t.total AS target_total
FROM ({{replayed_rows}}) s FULL JOIN shop_orders t ON s.order_id = t.order_id
WHERE (s.order_id, s.customer_id, s.status, s.total) IS DISTINCT FROM (t.order_id, t.customer_id, t.status, t.total)
