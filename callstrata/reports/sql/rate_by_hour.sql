-- The drop percent per hour of day in the default scope.
SELECT *, 100 * drops / calls AS drop_rate_pct
FROM (SELECT hour_of_day, sum(calls)::BIGINT AS calls, coalesce(sum(dropped_calls), 0)::BIGINT AS drops
      FROM $default_scope GROUP BY ALL)
ORDER BY hour_of_day
