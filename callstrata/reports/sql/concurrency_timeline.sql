-- Each tower's step curve, by one running sum over its whole timeline.
WITH endpoints AS (
    SELECT tower_id, unnest([start_time, end_ts]) AS event_ts, unnest([1, -1]) AS step FROM $silver_calls),
steps AS (SELECT tower_id, event_ts, sum(step)::BIGINT AS delta FROM endpoints GROUP BY ALL HAVING delta <> 0)
SELECT *, (sum(delta) OVER (PARTITION BY tower_id ORDER BY event_ts))::BIGINT AS in_progress FROM steps
