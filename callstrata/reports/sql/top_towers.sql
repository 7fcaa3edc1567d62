-- The twelve worst towers of the default scope.
SELECT (row_number() OVER (ORDER BY drops / calls DESC, tower_id))::INTEGER AS position, tower_id, city, calls, drops,
       ((20000 * drops + calls) // (2 * calls)) / 100 AS drop_rate_pct
FROM $rate_by_tower
ORDER BY position
LIMIT 12
