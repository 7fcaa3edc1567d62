-- Runs of three or more consecutive breach dates.
WITH breaches AS (
    SELECT *, lag(call_date) OVER (PARTITION BY tower_id ORDER BY call_date) IS DISTINCT FROM call_date - 1 AS opens
    FROM $rate_by_tower_day WHERE above_5_pct),
runs AS (
    SELECT *, max(if(opens, call_date, NULL)) OVER (PARTITION BY tower_id ORDER BY call_date) AS first_day
    FROM breaches)
SELECT tower_id, first_day, max(call_date) AS last_day, count(*) AS days, sum(calls)::BIGINT AS calls,
       sum(drops)::BIGINT AS drops, max(call_date) = (SELECT max(call_date) FROM $rate_by_tower_day) AS ongoing
FROM runs
GROUP BY tower_id, first_day
HAVING count(*) >= 3
