-- Each tower's overall drop percent in the default scope.
SELECT *, 100 * drops / calls AS drop_rate_pct
FROM (SELECT tower_id, city, sum(calls)::BIGINT AS calls, coalesce(sum(dropped_calls), 0)::BIGINT AS drops
      FROM $default_scope GROUP BY ALL)
