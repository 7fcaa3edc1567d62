-- Each tower-day's last week and the week before, by joining days with days.
WITH pairs AS (
    SELECT d.tower_id, d.call_date, d.call_date - e.call_date < 7 AS recent, e.calls, coalesce(e.drops, 0) AS drops
    FROM $rate_by_tower_day d
    JOIN $rate_by_tower_day e ON e.tower_id = d.tower_id AND d.call_date - e.call_date BETWEEN 0 AND 13)
SELECT tower_id, call_date,
       (sum(calls) FILTER (recent))::BIGINT AS calls_7d, (sum(drops) FILTER (recent))::BIGINT AS drops_7d,
       drops_7d / calls_7d AS rate_7d,
       sum(drops) FILTER (NOT recent) / sum(calls) FILTER (NOT recent) AS prior_rate_7d
FROM pairs
GROUP BY tower_id, call_date
