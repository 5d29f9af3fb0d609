SELECT feature_id, layer, lon AS x0, lat AS y0, e[1].lon AS x1, e[1].lat AS y1, e[2].lon AS x2, e[2].lat AS y2
FROM (SELECT feature_id, layer, lon, lat, unnest(list_zip(shape, shape[2:], true)) AS e FROM ({{usable_features}}))
