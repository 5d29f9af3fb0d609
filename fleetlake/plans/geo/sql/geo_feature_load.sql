WITH checked AS (
    SELECT feature_id, layer, code, CASE
        WHEN layer NOT IN ('poi', 'hospital', 'sensor', 'route', 'road', 'zone') THEN 'bad_layer'
        WHEN coalesce(len(shape), 0) = 0 THEN 'no_shape'
        WHEN len([v FOR v IN shape IF abs(v.lon) <= 180 AND abs(v.lat) <= 90]) < len(shape) THEN 'bad_coordinate'
        WHEN CASE WHEN layer = 'zone' THEN len(shape) < 4 WHEN layer IN ('route', 'road') THEN len(shape) < 2
                  ELSE len(shape) != 1 END THEN 'bad_size'
        WHEN layer = 'zone' AND shape[1] != shape[-1] THEN 'open_ring'
        WHEN rating NOT BETWEEN 0 AND 5 THEN 'bad_rating'
        WHEN layer = 'poi' AND NOT (shape[1].lon > -10 AND shape[1].lon < 5 AND shape[1].lat > 35 AND shape[1].lat < 44)
            THEN 'outside_box'
        ELSE 'loaded' END AS verdict
    FROM geo_features
)
SELECT feature_id, layer,
       if(verdict = 'loaded' AND layer = 'sensor' AND code IS NOT NULL
          AND feature_id > min(feature_id) OVER (PARTITION BY layer, code, verdict),
          'repeated_code', verdict) AS outcome
FROM checked
