SELECT *, shape[1].lon AS lon, shape[1].lat AS lat
FROM geo_features
WHERE len([v FOR v IN shape IF abs(v.lon) <= 180 AND abs(v.lat) <= 90]) = len(shape)
  AND CASE WHEN layer = 'zone' THEN len(shape) >= 4 AND shape[1] = shape[-1]
           WHEN layer IN ('route', 'road') THEN len(shape) >= 2 ELSE len(shape) = 1 END
