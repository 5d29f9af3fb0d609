-- The distance from (x1, y1) to (x2, y2).
2 * 6371 * asin(sqrt(least(1,
    sin(radians(y2 - y1) / 2) ^ 2 + cos(radians(y1)) * cos(radians(y2)) * sin(radians(x2 - x1) / 2) ^ 2)))
