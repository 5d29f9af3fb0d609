-- `total_bytes` in its largest unit, with one decimal.
SELECT (tenths // 10) || '.' || (tenths % 10) || ' ' || ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][unit + 1]
FROM (
    SELECT least(floor(log2(greatest(total_bytes, 1)) / 10), 5)::INT AS unit,
           (20 * total_bytes::HUGEINT // (1::BIGINT << (10 * unit)) + 1) // 2 AS tenths
)
