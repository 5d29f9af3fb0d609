SELECT zone_id, feature_id AS poi_id, category FROM ({{points_in_zones}}) WHERE layer = 'poi'
