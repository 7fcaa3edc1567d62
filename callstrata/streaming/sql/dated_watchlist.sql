-- The watchlist with each tower's eleventh and latest breach.
SELECT tower_id, count(*) AS days_above_5_pct, list(call_date ORDER BY call_date)[11] AS qualified_on,
       max(call_date) AS last_breach_on
FROM $rate_by_tower_day
WHERE above_5_pct
GROUP BY tower_id
HAVING count(*) > 10
