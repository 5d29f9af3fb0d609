SELECT instance, xid_age, 2100000000 - xid_age AS xids_left, xid_age / 21000000 AS risk_pct,
       CASE WHEN xid_age > 1800000000 THEN 'CRITICO' WHEN xid_age > 1500000000 THEN 'ALERTA'
            WHEN xid_age > 1000000000 THEN 'ATENCION' ELSE 'OK' END AS tier
FROM instance_catalogs
