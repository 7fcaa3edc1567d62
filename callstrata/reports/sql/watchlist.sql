-- Towers with more than ten breach dates.
SELECT tower_id, count(*) AS days_above_5_pct
FROM $rate_by_tower_day
WHERE above_5_pct
GROUP BY tower_id
HAVING count(*) > 10
ORDER BY 2 DESC, 1
