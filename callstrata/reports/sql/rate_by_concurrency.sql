-- The drop percent at each hourly peak.
SELECT *, ((20000 * drops + calls) // (2 * calls)) / 100 AS drop_rate_pct
FROM (SELECT peak_concurrent, sum(calls)::BIGINT AS calls, sum(dropped_calls)::BIGINT AS drops
      FROM $gold_tower_hour GROUP BY ALL)
ORDER BY peak_concurrent
